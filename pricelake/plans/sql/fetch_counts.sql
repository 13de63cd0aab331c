SELECT CASE grouping(load_date, ticker) WHEN 0 THEN 'symbol' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       load_date, ticker, count(*) AS payloads, count(DISTINCT ticker) AS symbols,
       coalesce(sum(bar_count), 0)::BIGINT AS bars
FROM (SELECT load_timestamp::DATE AS load_date, ticker, bar_count FROM read_payloads)
GROUP BY ROLLUP (load_date, ticker)
