WITH symbols AS (
    SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_key
    FROM (SELECT symbol FROM price_warehouse UNION SELECT ticker FROM watched_symbols)
)
SELECT symbol, date, symbol_key, symbol IN (SELECT ticker FROM watched_symbols) AS watched,
       min(date) OVER (PARTITION BY symbol) AS first_date,
       max(date) OVER (PARTITION BY symbol) AS last_date,
       strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter,
       date IN (SELECT trade_date FROM trading_days) AS trading_day,
       open, high, low, close, adj_close, volume
FROM current_bars
JOIN symbols USING (symbol)
