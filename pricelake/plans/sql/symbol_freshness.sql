SELECT *, CASE WHEN days_behind = 0 THEN 'fresh' WHEN days_behind > 0 THEN 'stale' ELSE 'absent' END
              AS status
FROM watched_symbols
LEFT JOIN (
    SELECT *, (SELECT count(*) FROM trading_days
               WHERE trade_date > last_date AND trade_date <= DATE '2025-12-05') AS days_behind
    FROM (
        SELECT symbol AS ticker, max(date) AS last_date, max(load_timestamp) AS last_load
        FROM price_warehouse
        WHERE date <= DATE '2025-12-05'
        GROUP BY symbol
    )
) USING (ticker)
