WITH stored AS (
    SELECT symbol AS ticker, max(date) AS last_date, max(load_timestamp) AS last_load
    FROM price_warehouse
    WHERE date <= DATE '2025-12-31'
    GROUP BY symbol
),
periods (period, first_day) AS (
    VALUES ('5d', DATE '2025-12-27'), ('1mo', DATE '2025-12-01'), ('3mo', DATE '2025-10-01'),
           ('1y', DATE '2025-01-01'), ('10y', DATE '2016-01-01')
),
reasons AS (
    SELECT ticker, last_date,
           CASE WHEN last_date IS NULL THEN 'new'
                WHEN EXISTS (FROM corporate_actions AS a
                             WHERE a.ticker = w.ticker AND action_type IN ('split', 'dividend')
                               AND ex_date BETWEEN last_load::DATE AND DATE '2025-12-31')
                    THEN 'restated'
                WHEN last_date < DATE '2025-01-01' THEN 'far_behind'
                ELSE 'top_up' END AS reason
    FROM watched_symbols AS w
    LEFT JOIN stored USING (ticker)
),
plans AS (
    SELECT *, CASE WHEN reason = 'top_up'
                   THEN (SELECT arg_max(period, first_day) FROM periods WHERE first_day <= last_date)
                   ELSE '10y' END AS period
    FROM reasons
)
SELECT plans.*, count(bar_ts) AS bar_count,
       CASE WHEN count(bar_ts) = 0
            THEN coalesce(any_value(message), 'No data returned for ' || plans.ticker) END AS error
FROM plans
JOIN periods USING (period)
LEFT JOIN provider_errors USING (ticker)
LEFT JOIN fetched_bars AS b ON b.ticker = plans.ticker AND bar_ts >= first_day
GROUP BY plans.ticker, last_date, reason, plans.period
