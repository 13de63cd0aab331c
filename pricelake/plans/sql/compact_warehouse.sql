SELECT current_bars.*, year(date)::INTEGER AS year, copies
FROM current_bars
JOIN (SELECT symbol, date, count(*) AS copies FROM price_warehouse GROUP BY ALL) USING (symbol, date)
