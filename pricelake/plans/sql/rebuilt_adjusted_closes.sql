WITH bars AS (
    SELECT symbol, date, close, adj_close
    FROM current_bars
    WHERE isfinite(close) AND close > 0 AND date <= DATE '2025-12-05'
),
notices AS (
    SELECT ticker, ex_date, action_type, arg_max(amount, action_id) AS amount
    FROM corporate_actions
    WHERE action_type IN ('split', 'dividend') AND isfinite(amount) AND amount > 0
      AND ex_date <= DATE '2025-12-05'
    GROUP BY ticker, ex_date, action_type
),
steps AS (
    SELECT ticker, ex_date,
           CASE action_type WHEN 'split' THEN 1 / amount ELSE 1 - amount / close * coalesce((
               SELECT product(splits.amount) FROM notices AS splits
               WHERE splits.action_type = 'split' AND splits.ticker = symbol
                 AND splits.ex_date > date AND splits.ex_date <= notices.ex_date
           ), 1) END AS step
    FROM notices
    ASOF JOIN bars ON ticker = symbol AND ex_date > date
)
SELECT *, CASE WHEN isfinite(adj_close) AND adj_close > 0 THEN adj_close / rebuilt_adj_close - 1 END
              AS deviation
FROM (
    SELECT *, close * coalesce((SELECT product(step) FROM steps
                                WHERE ticker = symbol AND ex_date > date AND step > 0), 1)
                  AS rebuilt_adj_close
    FROM bars
)
