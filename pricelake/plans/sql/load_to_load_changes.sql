WITH contents AS (
    SELECT ticker, load_timestamp, date,
           list_sort(list(DISTINCT [open, high, low, close, coalesce(adj_close, 'NaN'), volume]))
               AS content,
           dense_rank() OVER (PARTITION BY ticker ORDER BY load_timestamp) AS load_number
    FROM decoded_bars
    WHERE valid AND request_period = '10y'
    GROUP BY ticker, load_timestamp, date
)
SELECT ticker, max(newer.load_timestamp) AS load_timestamp, max(older.load_timestamp) AS previous_load,
       count(*) FILTER (older.content IS NULL) AS added,
       count(*) FILTER (newer.content IS NULL) AS dropped,
       count(*) FILTER (newer.content <> older.content) AS restated,
       count(*) FILTER (newer.content = older.content) AS unchanged
FROM contents AS newer
FULL JOIN (SELECT * REPLACE (load_number + 1 AS load_number) FROM contents) AS older
    USING (ticker, load_number, date)
GROUP BY ticker, load_number
HAVING count(newer.content) > 0
