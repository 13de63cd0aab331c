WITH splits AS (
    SELECT ticker, ex_date, arg_max(amount, action_id) AS amount
    FROM corporate_actions
    WHERE action_type = 'split' AND isfinite(amount) AND amount > 0
    GROUP BY ticker, ex_date
)
SELECT symbol, date, factor, open / factor AS open, high / factor AS high, low / factor AS low,
       close / factor AS close, volume * factor AS volume
FROM (
    SELECT *, coalesce((SELECT product(amount) FROM splits
                        WHERE splits.ticker = symbol AND ex_date > date), 1) AS factor
    FROM current_bars
)
