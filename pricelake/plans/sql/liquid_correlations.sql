WITH liquid AS (
    SELECT symbol FROM priced_bars WHERE year(date) = 2025
    GROUP BY symbol ORDER BY sum(volume) DESC, symbol LIMIT 100
),
moves AS (
    SELECT * FROM priced_bars SEMI JOIN liquid USING (symbol)
    WHERE year(date) = 2025 AND log_return IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves AS a
JOIN moves AS b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY symbol_a, symbol_b
HAVING days >= 20
