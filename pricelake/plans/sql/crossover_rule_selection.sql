WITH histories AS (
    SELECT symbol, date < '2025-09-01' AS training, log_return,
           list(adj_close) OVER (
               PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM priced_bars QUALIFY bar_number > 200
), decisions AS (
    SELECT *, list_avg(earlier[-fast:]) > 1.000000001 * list_avg(earlier[-slow:]) AS held
    FROM histories, unnest([5, 10, 20, 50]) AS f(fast), unnest([100, 150, 200]) AS s(slow)
), outcomes AS (
    SELECT symbol, fast, slow,
           count(*) FILTER (held AND training) AS train_held,
           count(*) FILTER (held AND NOT training) AS test_held,
           exp(coalesce(sum(log_return) FILTER (held AND training), 0)) AS train_growth,
           exp(coalesce(sum(log_return) FILTER (held AND NOT training), 0)) AS test_growth
    FROM decisions GROUP BY ALL HAVING bool_or(training)
)
SELECT * EXCLUDE (best),
       row_number() OVER (
           PARTITION BY symbol ORDER BY train_growth < (1 - 1e-9) * best, fast, slow
       ) = 1 AS chosen
FROM (SELECT *, max(train_growth) OVER (PARTITION BY symbol) AS best FROM outcomes)
