SELECT *
FROM (
    SELECT symbol, date,
           unnest([
               CASE WHEN NOT finite THEN 'not_finite' END,
               CASE WHEN finite AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)
                    THEN 'not_positive' END,
               CASE WHEN finite AND high < low THEN 'high_below_low' END,
               CASE WHEN finite AND high >= low AND (open > high OR open < low)
                    THEN 'open_outside_range' END,
               CASE WHEN finite AND high >= low AND (close > high OR close < low)
                    THEN 'close_outside_range' END,
               CASE WHEN volume < 0 THEN 'negative_volume' END,
               CASE WHEN closed THEN 'closed_day' END
           ]) AS rule,
           load_timestamp
    FROM (
        SELECT *, isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AS finite,
               date NOT IN (SELECT trade_date FROM trading_days) AS closed
        FROM current_bars
    )
)
WHERE rule IS NOT NULL
