WITH losses AS (
    SELECT symbol, date, 1 - ratio AS loss,
           list_reverse_sort(list(1 - ratio) OVER (
               PARTITION BY symbol ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
           )) AS earlier
    FROM priced_bars
    WHERE ratio IS NOT NULL
)
SELECT symbol, date, loss, earlier[3] AS value_at_risk,
       (earlier[1] + earlier[2] + earlier[3]) / 3 AS expected_shortfall,
       loss > earlier[3] AS breach,
       count(*) FILTER (loss > earlier[3]) OVER (
           PARTITION BY symbol ORDER BY date ROWS 249 PRECEDING
       ) AS breaches
FROM losses
WHERE len(earlier) = 250
