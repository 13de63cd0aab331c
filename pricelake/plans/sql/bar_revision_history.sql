WITH per_load AS (
    SELECT *
    FROM (
        SELECT symbol, date, open, high, low, close,
               CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close, volume, load_timestamp
        FROM decoded_bars
        WHERE valid
    )
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date, load_timestamp
        ORDER BY open DESC, high DESC, low DESC, close DESC, adj_close DESC NULLS LAST, volume DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM per_load
    QUALIFY (open, high, low, close, adj_close, volume) IS DISTINCT FROM
            lag((open, high, low, close, adj_close, volume))
                OVER (PARTITION BY symbol, date ORDER BY load_timestamp)
)
SELECT symbol, date, (row_number() OVER loads)::INTEGER AS version, open, high, low, close, adj_close,
       volume, load_timestamp AS valid_from, lead(load_timestamp) OVER loads AS valid_to
FROM changes
WINDOW loads AS (PARTITION BY symbol, date ORDER BY load_timestamp)
