SELECT symbol, count(*) FILTER (outcome = 1) AS raw_only, count(*) FILTER (outcome = 2) AS warehouse_only,
       count(*) FILTER (outcome = 3) AS bar_differs, count(*) FILTER (outcome = 4) AS adj_differs,
       count(*) FILTER (outcome = 5) AS agreeing
FROM (
    SELECT symbol,
           CASE WHEN w.volume IS NULL THEN 1
                WHEN r.volume IS NULL THEN 2
                WHEN r.open <> w.open OR r.high <> w.high OR r.low <> w.low OR r.close <> w.close
                     OR r.volume <> w.volume THEN 3
                WHEN coalesce(r.adj_close, 'NaN') <> coalesce(w.adj_close, 'NaN') THEN 4
                ELSE 5 END AS outcome
    FROM newest_bars AS r
    FULL JOIN current_bars AS w USING (symbol, date)
)
GROUP BY symbol
