SELECT symbol, date, adj_close,
       CASE WHEN bar_number >= 20 THEN avg(adj_close) OVER (history ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN bar_number >= 50 THEN avg(adj_close) OVER (history ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN bar_number >= 200 THEN avg(adj_close) OVER (history ROWS 199 PRECEDING) END AS sma_200
FROM priced_bars
WINDOW history AS (PARTITION BY symbol ORDER BY date)
