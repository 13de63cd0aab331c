-- The stored copy that counts for each symbol and date.
SELECT *
FROM price_warehouse
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY load_timestamp DESC, inserted_at DESC
) = 1
