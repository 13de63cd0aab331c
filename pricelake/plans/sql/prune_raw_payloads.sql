WITH live AS (
    SELECT data, ticker, request_period, request_interval, load_timestamp,
           count(DISTINCT date) AS live_dates
    FROM decoded_bars
    SEMI JOIN newest_bars USING (symbol, date, load_timestamp)
    WHERE valid
    GROUP BY ALL
)
SELECT ticker, request_period, load_timestamp, copies, coalesce(live_dates, 0) AS live_dates,
       live_dates IS NOT NULL OR load_timestamp >= TIMESTAMP '2025-12-25' AS retained
FROM (SELECT *, count(*) AS copies FROM raw_payloads GROUP BY ALL)
LEFT JOIN live USING (data, ticker, request_period, request_interval, load_timestamp)
