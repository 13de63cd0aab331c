SELECT received_at::DATE AS day, venue, count(*) AS trades, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay IS NULL) AS unusable, count(*) FILTER (delay > 60) AS late,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT trade_id, received_at, venue, count(*) AS copies FROM trade_ticks GROUP BY ALL)
LEFT JOIN (SELECT trade_id, epoch(received_at - ts) AS delay FROM usable_trades) USING (trade_id)
GROUP BY day, venue
