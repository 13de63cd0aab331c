WITH numbered AS (
    SELECT trade_date AS date, row_number() OVER (ORDER BY trade_date) AS day_number FROM trading_days
),
spans AS (
    SELECT symbol, min(date) AS first_day, max(date) AS last_day
    FROM price_warehouse
    SEMI JOIN numbered USING (date)
    GROUP BY symbol
),
missing AS (
    SELECT symbol, date, day_number - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM (FROM spans JOIN numbered ON date BETWEEN first_day AND last_day)
    ANTI JOIN price_warehouse USING (symbol, date)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missing
GROUP BY symbol, gap
