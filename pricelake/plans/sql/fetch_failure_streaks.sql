SELECT ticker, min(load_timestamp) FILTER (NOT succeeded) AS first_failure,
       max(load_timestamp) FILTER (NOT succeeded) AS last_failure,
       count(*) FILTER (NOT succeeded) AS failed_loads,
       max(load_timestamp) FILTER (succeeded) AS recovered_at
FROM (
    SELECT *,
           sum(succeeded::INTEGER) OVER (PARTITION BY ticker ORDER BY load_timestamp DESC) AS streak
    FROM load_outcomes
)
GROUP BY ticker, streak
HAVING failed_loads > 0
