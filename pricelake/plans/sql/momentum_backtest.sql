WITH monthly AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(adj_close, date) AS price
    FROM priced_bars
    GROUP BY ALL
),
ranked AS (
    SELECT m.month, later.price / m.price AS growth,
           row_number() OVER (PARTITION BY m.month ORDER BY m.price / earlier.price, m.symbol) - 1
               AS place,
           count(*) OVER (PARTITION BY m.month) AS members
    FROM monthly AS m
    JOIN monthly AS earlier ON earlier.symbol = m.symbol AND earlier.month = m.month - INTERVAL 6 MONTH
    LEFT JOIN monthly AS later ON later.symbol = m.symbol AND later.month = m.month + INTERVAL 1 MONTH
)
SELECT month, (1 + 5 * place // members)::INTEGER AS quintile, count(*) AS symbols,
       count(growth) AS followed, avg(growth) AS next_growth
FROM ranked
GROUP BY month, quintile
