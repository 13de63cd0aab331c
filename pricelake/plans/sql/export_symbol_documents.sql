SELECT symbol, date, (row_number() OVER (PARTITION BY symbol ORDER BY date) - 1)::INTEGER AS position,
       open, high, low, close, adj_close, volume
FROM current_bars
