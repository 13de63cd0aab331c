WITH copies AS (
    SELECT *, inserted_at::DATE = DATE '2025-12-06' AS undone,
           row_number() OVER (
               PARTITION BY symbol, date ORDER BY load_timestamp DESC, inserted_at DESC
           ) AS place
    FROM price_warehouse
)
SELECT symbol, date, count(*) FILTER (undone) AS rows_removed,
       count(*) FILTER (NOT undone) AS rows_left,
       CASE WHEN bool_and(undone) THEN 'lost' WHEN arg_min(undone, place) THEN 'reverted'
            ELSE 'unchanged' END AS effect,
       arg_min(close, place) AS close_before,
       arg_min(close, place) FILTER (NOT undone) AS close_after,
       arg_min(load_timestamp, place) AS load_before,
       arg_min(load_timestamp, place) FILTER (NOT undone) AS load_after
FROM copies
GROUP BY symbol, date
HAVING bool_or(undone)
