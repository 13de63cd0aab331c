SELECT ticker, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(shift) AS period_start,
       count(*) AS trades, sum(size)::BIGINT AS volume, sum(price * size) / sum(size) AS vwap
FROM (SELECT *, unnest([0, 10, 20]) AS shift FROM usable_trades)
WHERE received_at <= ts + INTERVAL 10 MINUTE
GROUP BY ticker, period_start
