SELECT symbol, bar_interval, date_trunc(unit, date)::DATE AS period_start,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, last(adj_close ORDER BY date) AS adj_close,
       sum(volume)::BIGINT AS volume, count(*) AS days
FROM (
    SELECT *, unnest(['1wk', '1mo', '3mo']) AS bar_interval,
           unnest(['week', 'month', 'quarter']) AS unit
    FROM current_bars
    WHERE least(open, high, low, close) > 0 AND isfinite(greatest(open, high, low, close))
)
GROUP BY symbol, bar_interval, period_start
