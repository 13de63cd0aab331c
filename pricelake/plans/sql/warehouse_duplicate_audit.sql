SELECT symbol, sum(copies)::BIGINT AS stored_rows, count(*) AS dates,
       (SELECT count(DISTINCT inserted_at) FROM price_warehouse AS w WHERE w.symbol = d.symbol) AS runs,
       max(copies) AS max_copies, count(*) FILTER (contents > 1) AS conflicting_dates,
       count(*) FILTER (stale) AS stale_dates
FROM (
    SELECT symbol, count(*) AS copies,
           count(DISTINCT (open, high, low, close, adj_close, volume)) AS contents,
           last(load_timestamp ORDER BY inserted_at) < max(load_timestamp) AS stale
    FROM price_warehouse
    GROUP BY symbol, date
) AS d
GROUP BY symbol
