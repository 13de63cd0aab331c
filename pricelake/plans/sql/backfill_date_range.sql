WITH rebuilt AS (
    SELECT * FROM newest_bars WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
)
SELECT * FROM price_warehouse
WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
   OR symbol NOT IN (SELECT symbol FROM rebuilt)
UNION ALL
SELECT * FROM rebuilt
