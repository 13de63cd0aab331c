SELECT * EXCLUDE (traded), traded / volume AS vwap,
       sum(traded) OVER so_far / sum(volume) OVER so_far AS day_vwap
FROM (
    SELECT ticker AS symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
           first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, trade_id) AS close, sum(size)::BIGINT AS volume,
           count(*) AS trades, sum(price * size) AS traded
    FROM usable_trades
    GROUP BY symbol, bar_start
)
WINDOW so_far AS (PARTITION BY symbol, bar_start::DATE ORDER BY bar_start)
