SELECT ticker, count(*) FILTER (day = DATE '2025-12-31') AS bars, max(day) AS last_date,
       count(*) FILTER (day = DATE '2025-12-31') > 0 AS available
FROM watched_symbols
LEFT JOIN (
    SELECT ticker, bar_ts::DATE AS day
    FROM provider_bars
    WHERE bar_ts::DATE <= DATE '2025-12-31' AND ticker NOT IN (SELECT ticker FROM provider_errors)
) USING (ticker)
GROUP BY ticker
