WITH steps AS (
    SELECT symbol, date, lag(date) OVER history AS previous_date,
           (adj_close / close) / lag(adj_close / close) OVER history AS step
    FROM current_bars
    WHERE isfinite(close) AND close > 0 AND isfinite(adj_close) AND adj_close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
),
noticed AS (
    SELECT *, (SELECT count(DISTINCT (ex_date, action_type)) FROM corporate_actions
               WHERE ticker = symbol AND action_type IN ('dividend', 'split')
                 AND ex_date > previous_date AND ex_date <= date) AS notices
    FROM steps
    WHERE previous_date IS NOT NULL
)
SELECT *, CASE WHEN notices = 0 THEN 'unexplained' ELSE 'not_applied' END AS finding
FROM noticed
WHERE (step < 0.999 OR step > 1.001) = (notices = 0)
