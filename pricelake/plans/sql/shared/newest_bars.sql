-- The valid bar of the newest load for each symbol and date.
SELECT symbol, date, open, high, low, close, adj_close, volume, ticker, load_timestamp,
       TIMESTAMP '2026-01-01 01:00:00' AS inserted_at
FROM decoded_bars
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY load_timestamp DESC, open DESC, high DESC, low DESC, close DESC,
             adj_close DESC NULLS LAST, volume DESC
) = 1
