SELECT symbol, max(date) AS last_date,
       arg_max(adj_close, date) / arg_max(adj_close, date) FILTER (date <= '2025-10-28') - 1 AS return_1mo,
       arg_max(adj_close, date) / arg_max(adj_close, date) FILTER (date <= '2024-12-31') - 1 AS return_ytd,
       arg_max(adj_close, date) / arg_max(adj_close, date) FILTER (date <= '2024-11-28') - 1 AS return_1y,
       arg_max(adj_close, date) / arg_max(adj_close, date) FILTER (date <= '2022-11-28') - 1 AS return_3y,
       arg_max(adj_close, date) / arg_max(adj_close, date) FILTER (date <= '2020-11-28') - 1 AS return_5y
FROM priced_bars
WHERE date <= DATE '2025-11-28'
GROUP BY symbol
