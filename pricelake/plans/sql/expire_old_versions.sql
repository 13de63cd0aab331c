SELECT year(date)::INTEGER AS year, count(*) AS rows_before,
       count(DISTINCT (symbol, date)) AS rows_live, count(DISTINCT (symbol, date)) AS rows_on_disk
FROM price_warehouse
GROUP BY ALL
