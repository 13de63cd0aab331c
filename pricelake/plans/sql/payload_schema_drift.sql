WITH objects AS (
    SELECT ticker, load_timestamp,
           unnest(CASE WHEN status = 'source_error' THEN [data::JSON] ELSE bars END) AS object
    FROM read_payloads
),
members AS (
    SELECT ticker, load_timestamp, unnest(json_keys(object)) AS field,
           unnest(json_type(object, '$.*')) AS found
    FROM objects
)
SELECT field,
       CASE WHEN found IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN found = 'DOUBLE' THEN 'float'
            WHEN found = 'VARCHAR' THEN 'string'
            ELSE lower(found) END AS json_type,
       count(*) AS occurrences, count(DISTINCT ticker) AS tickers,
       min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
       field IN ('Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume') AS expected
FROM members
GROUP BY ALL
