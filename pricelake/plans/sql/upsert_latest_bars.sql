SELECT loaded.*, CASE WHEN stored.symbol IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM newest_bars AS loaded
LEFT JOIN current_bars AS stored USING (symbol, date)
WHERE stored.symbol IS NULL OR loaded.load_timestamp > stored.load_timestamp
UNION ALL
SELECT stored.*, 'kept'
FROM current_bars AS stored
LEFT JOIN newest_bars AS loaded USING (symbol, date)
WHERE loaded.symbol IS NULL OR loaded.load_timestamp <= stored.load_timestamp
