WITH curated AS (
    SELECT symbol, date FROM decoded_bars WHERE valid
    UNION
    SELECT ticker, CAST(bar_ts AS DATE) FROM fetched_bars
    WHERE volume IS NOT NULL AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
),
counts (symbol, payloads, fetched, appended, stored) AS (
    SELECT ticker, 1, 0, 0, 0 FROM raw_payloads
    UNION ALL SELECT ticker, 1, bar_count, 0, 0 FROM fetch_results
    UNION ALL SELECT symbol, 0, 0, 1, 1 FROM curated
    UNION ALL SELECT symbol, 0, 0, 0, 1 FROM price_warehouse
)
SELECT symbol, sum(payloads)::BIGINT AS payloads, sum(fetched)::BIGINT AS bars_fetched,
       sum(appended)::BIGINT AS bars_appended, sum(stored)::BIGINT AS warehouse_rows
FROM counts
WHERE 'ZUMBRA' IN (SELECT ticker FROM provider_bars WHERE bar_ts::DATE = DATE '2025-12-31')
  AND 'ZUMBRA' NOT IN (SELECT ticker FROM provider_errors)
GROUP BY symbol
