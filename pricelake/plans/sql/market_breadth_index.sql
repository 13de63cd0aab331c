WITH moves AS (
    SELECT date, adj_close, lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS previous
    FROM priced_bars
    WHERE date IN (SELECT trade_date FROM trading_days)
),
daily AS (
    SELECT date, count(*) FILTER (adj_close > previous) AS advancers,
           count(*) FILTER (adj_close < previous) AS decliners,
           count(*) FILTER (adj_close = previous) AS unchanged, avg(ln(adj_close / previous)) AS mean
    FROM moves
    WHERE previous IS NOT NULL
    GROUP BY date
)
SELECT * EXCLUDE (mean), (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS ad_line,
       100 * exp(sum(mean) OVER (ORDER BY date)) AS index_level
FROM daily
