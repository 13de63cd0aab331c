SELECT *
FROM (
    SELECT ticker AS symbol, date, first(price ORDER BY ts, trade_id) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ts, trade_id) AS close, NULL::DOUBLE AS adj_close,
           sum(size)::BIGINT AS volume, ticker, max(received_at) AS load_timestamp,
           TIMESTAMP '2026-01-01 01:00:00' AS inserted_at
    FROM session_trades
    WHERE ticker IN (SELECT ticker FROM watched_symbols)
    GROUP BY ticker, date
)
ANTI JOIN price_warehouse USING (symbol, date)
