SELECT symbol, date, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
       first(adj_close ORDER BY load_timestamp, adj_close DESC) AS first_adj_close,
       last(adj_close ORDER BY load_timestamp, adj_close) AS last_adj_close
FROM decoded_bars
WHERE valid AND isfinite(adj_close)
GROUP BY symbol, date
HAVING first_adj_close <> last_adj_close
