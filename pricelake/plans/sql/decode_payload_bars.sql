SELECT symbol, load_timestamp, position, date, open, high, low, close, adj_close, volume
FROM decoded_bars
