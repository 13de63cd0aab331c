SELECT *, volume / usual_volume AS multiple
FROM (
    SELECT symbol, date, volume, median(volume::DOUBLE) OVER earlier AS usual_volume
    FROM current_bars
    WHERE volume >= 0
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 20
)
WHERE usual_volume > 0 AND volume > 3 * usual_volume
