SELECT DISTINCT ON (trade_id) trade_id, ticker, ts, price, size,
       CASE WHEN ticker IS NULL THEN 'no_ticker'
            WHEN ts IS NULL THEN 'no_time'
            WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
            WHEN (size > 0) IS NOT TRUE THEN 'bad_size'
            WHEN received_at > ts + INTERVAL 60 SECOND THEN 'late'
            ELSE 'on_time' END AS status
FROM trade_ticks
