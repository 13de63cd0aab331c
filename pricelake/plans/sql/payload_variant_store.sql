SELECT ticker, load_timestamp,
       CASE WHEN payload IS NULL THEN 'unparsed'
            WHEN json_type(payload) IN ('ARRAY', 'OBJECT') THEN lower(json_type(payload))
            ELSE 'scalar' END AS kind,
       CASE WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)::BIGINT END AS elements,
       CASE WHEN json_type(payload, '$[0].Date') = 'VARCHAR'
            THEN json_extract_string(payload, '$[0].Date') END AS first_date_text,
       CASE WHEN json_type(payload, '$[#-1].Date') = 'VARCHAR'
            THEN json_extract_string(payload, '$[#-1].Date') END AS last_date_text,
       CASE WHEN json_type(payload, '$.error') = 'VARCHAR'
            THEN json_extract_string(payload, '$.error') END AS error
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS payload FROM raw_payloads)
