SELECT b.symbol, b.date, max(s.adj_close) AS high_52w, min(s.adj_close) AS low_52w, count(*) AS bars,
       count(*) > 1 AND count(*) FILTER (s.adj_close >= b.adj_close) = 1 AS new_high,
       count(*) > 1 AND count(*) FILTER (s.adj_close <= b.adj_close) = 1 AS new_low
FROM priced_bars AS b
JOIN priced_bars AS s ON s.symbol = b.symbol AND s.date BETWEEN b.date - 363 AND b.date
GROUP BY b.symbol, b.date
