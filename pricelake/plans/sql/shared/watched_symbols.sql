-- The distinct tickers of the watchlist.
SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL
