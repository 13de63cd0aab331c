SELECT symbol, b.date, close AS bar_close, last(price ORDER BY ts, trade_id) AS tick_close,
       last(price ORDER BY ts, trade_id) / close AS close_ratio, count(*) AS trades,
       count(*) FILTER (price < low OR price > high) AS outside_range
FROM current_bars AS b
JOIN session_trades AS t ON t.ticker = b.symbol AND t.date = b.date
WHERE isfinite(low) AND isfinite(high) AND isfinite(close) AND low > 0 AND high > 0 AND close > 0
GROUP BY symbol, b.date, close
