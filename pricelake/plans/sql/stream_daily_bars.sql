SELECT ticker AS symbol, date, first(price ORDER BY ts, trade_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, trade_id) AS close, sum(size)::BIGINT AS volume,
       count(*) AS trades
FROM session_trades
GROUP BY symbol, date
