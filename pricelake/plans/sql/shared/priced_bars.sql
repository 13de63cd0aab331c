-- Current bars with a usable adjusted close, each set against the one before.
SELECT symbol, date, adj_close, volume,
       row_number() OVER history AS bar_number,
       lag(date) OVER history AS previous_date,
       adj_close / lag(adj_close) OVER history AS ratio,
       ln(adj_close / lag(adj_close) OVER history) AS log_return
FROM current_bars
WHERE isfinite(adj_close) AND adj_close > 0
WINDOW history AS (PARTITION BY symbol ORDER BY date)
