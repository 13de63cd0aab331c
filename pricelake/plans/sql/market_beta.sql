SELECT s.symbol, year(date)::INTEGER AS year, count(*) AS pairs,
       CASE WHEN count(DISTINCT m.log_return) > 1 THEN regr_slope(s.log_return, m.log_return) END AS beta,
       CASE WHEN count(DISTINCT m.log_return) > 1 AND count(DISTINCT s.log_return) > 1
            THEN corr(s.log_return, m.log_return) END AS correlation
FROM priced_bars AS s
JOIN priced_bars AS m USING (date, previous_date)
WHERE m.symbol = 'ZUMBRA'
GROUP BY s.symbol, year
HAVING pairs >= 20
