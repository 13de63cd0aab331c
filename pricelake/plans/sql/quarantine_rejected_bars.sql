SELECT ticker, load_timestamp, position, date,
       concat_ws(',',
                 CASE WHEN date IS NULL THEN 'date' END,
                 CASE WHEN isnan(open) IS NOT FALSE THEN 'open' END,
                 CASE WHEN isnan(high) IS NOT FALSE THEN 'high' END,
                 CASE WHEN isnan(low) IS NOT FALSE THEN 'low' END,
                 CASE WHEN isnan(close) IS NOT FALSE THEN 'close' END,
                 CASE WHEN volume IS NULL THEN 'volume' END) AS reason,
       EXISTS (FROM newest_bars AS good WHERE good.symbol = bad.symbol AND good.date = bad.date)
           AS recovered
FROM decoded_bars AS bad
WHERE status = 'ok' AND NOT valid
UNION ALL
SELECT ticker, load_timestamp, NULL, NULL, status, false FROM read_payloads WHERE status <> 'ok'
