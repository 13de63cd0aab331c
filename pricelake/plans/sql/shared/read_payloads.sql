-- Each raw row with its status and its bars as a list of JSON values.
SELECT * EXCLUDE (kind, elements),
       CASE WHEN error IS NOT NULL THEN 'source_error'
            WHEN elements IS NULL THEN 'malformed'
            WHEN len(elements) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN error IS NULL THEN coalesce(len(elements), 0) ELSE 0 END AS bar_count,
       CASE WHEN error IS NULL THEN elements ELSE ['null'::JSON] END AS bars
FROM (
    SELECT *,
           CASE WHEN kind = 'OBJECT' THEN json_extract_string(data, '$.error') END AS error,
           CASE WHEN kind = 'OBJECT' THEN [data::JSON]
                WHEN kind = 'ARRAY' THEN
                    CASE WHEN list_has_all(['OBJECT', 'NULL'], json_type(data, '$[*]'))
                         THEN json_extract(data, '$[*]') END
           END AS elements
    FROM (SELECT *, CASE WHEN json_valid(data) THEN json_type(data) END AS kind FROM raw_payloads)
)
