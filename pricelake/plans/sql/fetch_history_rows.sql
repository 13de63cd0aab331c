SELECT ticker, strftime(bar_ts, '%Y-%m-%d') AS date_text, open, high, low, close, adj_close, volume,
       NULL::VARCHAR AS error
FROM fetched_bars
UNION ALL BY NAME
SELECT ticker, error FROM fetch_results WHERE error IS NOT NULL
