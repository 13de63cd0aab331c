SELECT symbol, date,
       CASE WHEN bar_number > 21
            THEN sqrt(252) * stddev_samp(log_return) OVER (history ROWS 20 PRECEDING)
       END AS volatility_21,
       CASE WHEN bar_number > 252
            THEN sqrt(252) * stddev_samp(log_return) OVER (history ROWS 251 PRECEDING)
       END AS volatility_252
FROM priced_bars
WHERE bar_number > 1
WINDOW history AS (PARTITION BY symbol ORDER BY date)
