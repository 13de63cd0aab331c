SELECT row_number() OVER (
           ORDER BY ticker, load_timestamp, request_period, request_interval, data NULLS FIRST
       )::INTEGER AS position,
       data, ticker, request_period, request_interval, load_timestamp, count(*) OVER () AS raw_rows
FROM raw_payloads
QUALIFY position <= 5
