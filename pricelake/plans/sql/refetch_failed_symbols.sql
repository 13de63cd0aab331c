SELECT ticker, CASE WHEN last_load IS NULL THEN 'never_landed' ELSE 'last_failed' END AS reason,
       last_load, bar_count, error
FROM fetch_results
LEFT JOIN (
    SELECT ticker, max(load_timestamp) AS last_load, arg_max(succeeded, load_timestamp) AS succeeded
    FROM load_outcomes
    GROUP BY ticker
) USING (ticker)
WHERE succeeded IS NOT TRUE
