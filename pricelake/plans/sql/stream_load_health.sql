SELECT date_trunc('hour', load_timestamp) AS hour_start, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'source_error') AS source_error,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'empty') AS "empty", sum(bar_count)::BIGINT AS bars,
       count(DISTINCT ticker) AS symbols
FROM read_payloads
GROUP BY hour_start
