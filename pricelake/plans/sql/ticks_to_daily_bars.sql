SELECT ticker AS symbol, ts::DATE AS date, first(price ORDER BY ts, trade_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, trade_id) AS close,
       NULL::DOUBLE AS adj_close, sum(size)::BIGINT AS volume, count(*) AS trades
FROM usable_trades
GROUP BY symbol, date
