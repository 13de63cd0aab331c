SELECT symbol, date, previous_date, ratio - 1 AS simple_return, log_return,
       adj_close / first(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS growth
FROM priced_bars
