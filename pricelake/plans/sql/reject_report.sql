SELECT ticker, reason, count(*) AS rejected
FROM (
    SELECT ticker, status AS reason FROM read_payloads WHERE status <> 'ok'
    UNION ALL
    SELECT ticker,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN isnan(open) IS NOT FALSE THEN 'missing_open'
                WHEN isnan(high) IS NOT FALSE THEN 'missing_high'
                WHEN isnan(low) IS NOT FALSE THEN 'missing_low'
                WHEN isnan(close) IS NOT FALSE THEN 'missing_close'
                ELSE 'missing_volume' END
    FROM decoded_bars
    WHERE status = 'ok' AND NOT valid
)
GROUP BY ticker, reason
