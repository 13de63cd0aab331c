-- Per watched symbol, the number of bars fetched or the error.
SELECT ticker, count(bar_ts) AS bar_count,
       CASE WHEN count(bar_ts) = 0
            THEN coalesce(any_value(message), 'No data returned for ' || ticker) END AS error
FROM watched_symbols
LEFT JOIN provider_errors USING (ticker)
LEFT JOIN fetched_bars USING (ticker)
GROUP BY ticker
