-- Whether each load of a ticker holds a valid bar.
SELECT ticker, load_timestamp,
       (ticker, load_timestamp) IN (SELECT ticker, load_timestamp FROM decoded_bars WHERE valid)
           AS succeeded
FROM (SELECT DISTINCT ticker, load_timestamp FROM raw_payloads)
