SELECT ticker, entries,
       CASE WHEN current_ticker IS NOT NULL THEN 'renamed'
            WHEN NOT served AND tidy_served THEN 'misspelt'
            WHEN NOT served THEN 'unknown'
            ELSE 'repeated' END AS finding,
       coalesce(current_ticker, CASE WHEN finding = 'misspelt' THEN upper(trim(ticker)) END)
           AS suggestion
FROM (
    SELECT ticker, count(*) AS entries, ticker IN (SELECT ticker FROM provider_bars) AS served,
           upper(trim(ticker)) IN (SELECT ticker FROM provider_bars) AS tidy_served
    FROM watchlist
    WHERE ticker IS NOT NULL
    GROUP BY ticker
)
LEFT JOIN present_names USING (ticker)
WHERE current_ticker IS NOT NULL OR NOT served OR entries > 1
