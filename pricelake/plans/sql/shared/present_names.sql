-- Each renamed ticker with its present name and the renames up to it, both null in a loop.
WITH RECURSIVE successors AS (
    SELECT ticker, last(new_ticker ORDER BY ex_date, action_id) AS successor
    FROM corporate_actions
    WHERE action_type = 'rename' AND ex_date IS NOT NULL AND new_ticker <> ticker
    GROUP BY ticker
),
walks (ticker, reached, hops) AS (
    SELECT ticker, successor, 1 FROM successors
    UNION ALL
    SELECT walks.ticker, successor, hops + 1
    FROM walks
    JOIN successors ON successors.ticker = reached
    WHERE hops <= (SELECT count(*) FROM successors)
)
SELECT ticker, reached AS current_ticker, hops
FROM successors
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT ticker FROM successors)) USING (ticker)
