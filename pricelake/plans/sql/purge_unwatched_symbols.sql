SELECT symbol, watched,
       count(*) FILTER (raw AND NOT watched) AS raw_removed,
       count(*) FILTER (raw AND watched) AS raw_left,
       count(*) FILTER (NOT raw AND NOT watched) AS warehouse_removed,
       count(*) FILTER (NOT raw AND watched) AS warehouse_left
FROM (
    SELECT *, symbol IN (SELECT ticker FROM watched_symbols) AS watched
    FROM (
        SELECT ticker AS symbol, true AS raw FROM raw_payloads
        UNION ALL
        SELECT symbol, false FROM price_warehouse
    )
)
GROUP BY symbol, watched
