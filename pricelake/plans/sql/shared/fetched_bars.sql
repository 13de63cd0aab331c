-- The provider's ten years of bars for watched symbols whose request succeeds.
SELECT *
FROM provider_bars
WHERE CAST(bar_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
  AND ticker IN (SELECT ticker FROM watched_symbols)
  AND ticker NOT IN (SELECT ticker FROM provider_errors)
