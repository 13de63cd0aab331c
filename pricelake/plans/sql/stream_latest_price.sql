WITH latest AS (
    SELECT DISTINCT ON (ticker) ticker, trade_id, ts, price
    FROM usable_trades
    ORDER BY ts DESC, trade_id DESC
)
SELECT DISTINCT ON (latest.ticker) latest.*, earlier.ts::DATE AS previous_date,
       earlier.price AS previous_price
FROM latest
LEFT JOIN usable_trades AS earlier
    ON earlier.ticker = latest.ticker AND earlier.ts::DATE < latest.ts::DATE
ORDER BY earlier.ts DESC, earlier.trade_id DESC
