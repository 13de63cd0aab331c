SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month, count(*) AS bars, count(DISTINCT symbol) AS symbols,
       coalesce(sum(volume), 0)::BIGINT AS volume, coalesce(sum(close * volume), 0) AS traded_value
FROM (SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month FROM current_bars)
WHERE isfinite(close) AND close > 0 AND volume >= 0
GROUP BY ROLLUP (year, month)
