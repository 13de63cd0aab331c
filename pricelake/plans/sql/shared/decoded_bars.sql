-- Every bar of every payload with typed fields, and whether it is valid.
SELECT *,
       coalesce(date IS NOT NULL AND volume IS NOT NULL
                AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)), false) AS valid
FROM (
    SELECT * EXCLUDE (bar, date_text, prices),
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
                THEN TRY_CAST(date_text AS DATE) END AS date,
           prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
           prices[5] AS adj_close,
           CASE WHEN json_type(bar, '$.Volume') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(bar, '$.Volume') AS BIGINT) END AS volume
    FROM (
        SELECT *,
               json_extract_string(bar, '$.Date') AS date_text,
               [CASE WHEN json_type(price) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                       OR json_extract_string(price, '$') IN ('NaN', 'Infinity', '-Infinity')
                     THEN TRY_CAST(json_extract_string(price, '$') AS DOUBLE) END
                FOR price IN json_extract(bar, ['/Open', '/High', '/Low', '/Close', '/Adj Close'])
               ] AS prices
        FROM (
            SELECT * EXCLUDE (bars, error, bar_count), ticker AS symbol, unnest(bars) AS bar,
                   CAST(generate_subscripts(bars, 1) - 1 AS INTEGER) AS position
            FROM read_payloads
        )
    )
)
