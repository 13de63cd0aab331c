-- Each usable trade once.
SELECT *
FROM trade_ticks
WHERE ticker IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND size > 0
QUALIFY row_number() OVER (PARTITION BY trade_id) = 1
