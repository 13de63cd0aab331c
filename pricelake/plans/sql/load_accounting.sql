WITH spans AS (
    SELECT min(load_timestamp) AS earliest, max(load_timestamp) AS latest
    FROM decoded_bars
    WHERE valid
    GROUP BY symbol, date
),
counts (moment, payloads, bars, invalid, kept, first_seen) AS (
    SELECT load_timestamp, 1, 0, 0, 0, 0 FROM raw_payloads
    UNION ALL SELECT load_timestamp, 0, 1, (NOT valid)::INTEGER, 0, 0 FROM decoded_bars
    UNION ALL SELECT latest, 0, 0, 0, 1, 0 FROM spans
    UNION ALL SELECT earliest, 0, 0, 0, 0, 1 FROM spans
)
SELECT moment::DATE AS load_date, sum(payloads)::BIGINT AS payloads, sum(bars)::BIGINT AS bars,
       sum(invalid)::BIGINT AS invalid, sum(bars - invalid - kept)::BIGINT AS superseded,
       sum(kept)::BIGINT AS kept, sum(first_seen)::BIGINT AS first_seen
FROM counts
GROUP BY load_date
