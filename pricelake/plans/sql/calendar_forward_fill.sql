WITH kept AS (
    SELECT symbol, date AS source_date, close, volume
    FROM current_bars
    WHERE isfinite(close) AND close > 0 AND date IN (SELECT trade_date FROM trading_days)
),
grid AS (
    SELECT symbol, trade_date AS date
    FROM (SELECT symbol, min(source_date) AS first_day, max(source_date) AS last_day FROM kept GROUP BY 1)
    JOIN trading_days ON trade_date BETWEEN first_day AND last_day
)
SELECT grid.symbol, date, source_date, close,
       CASE WHEN source_date = date THEN volume ELSE 0 END AS volume, source_date < date AS filled
FROM grid
ASOF JOIN kept ON grid.symbol = kept.symbol AND date >= source_date
