WITH RECURSIVE renames AS (
    SELECT ticker, ex_date, arg_max(new_ticker, action_id) AS new_ticker
    FROM corporate_actions
    WHERE action_type = 'rename' AND ex_date IS NOT NULL AND new_ticker <> ticker
    GROUP BY ticker, ex_date
),
names AS (
    SELECT symbol AS stored_as, date, symbol AS name, date AS since, 0 AS hops FROM current_bars
    UNION ALL
    SELECT stored_as, date, arg_min(new_ticker, ex_date), min(ex_date), hops + 1
    FROM names JOIN renames ON ticker = name AND ex_date > since
    GROUP BY stored_as, date, hops
),
present AS (
    SELECT stored_as, date, arg_max(name, hops) AS name, max(hops) AS hops FROM names GROUP BY ALL
)
SELECT name AS symbol, bars.date, open, high, low, close, adj_close, volume, stored_as
FROM current_bars AS bars
JOIN present ON stored_as = bars.symbol AND present.date = bars.date
QUALIFY row_number() OVER (PARTITION BY name, bars.date ORDER BY hops, stored_as DESC) = 1
