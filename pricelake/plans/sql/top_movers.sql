SELECT date, CASE WHEN ratio > 1 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (
           PARTITION BY date, ratio > 1 ORDER BY CASE WHEN ratio > 1 THEN -ratio ELSE ratio END, symbol
       ))::INTEGER AS rank,
       symbol, ratio - 1 AS simple_return
FROM priced_bars
WHERE ratio <> 1
QUALIFY rank <= 10
