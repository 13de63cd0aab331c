WITH troughs AS (
    SELECT *
    FROM (
        SELECT symbol, date, adj_close, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS peak
        FROM priced_bars
    )
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY adj_close / peak, date) = 1
)
SELECT t.symbol, 1 - t.adj_close / peak AS drawdown,
       max(b.date) FILTER (t.adj_close < peak AND b.date < t.date AND b.adj_close = peak) AS peak_date,
       max(t.date) FILTER (t.adj_close < peak) AS trough_date,
       min(b.date) FILTER (t.adj_close < peak AND b.date > t.date AND b.adj_close >= peak)
           AS recovery_date
FROM troughs AS t
JOIN priced_bars AS b USING (symbol)
GROUP BY t.symbol, drawdown
