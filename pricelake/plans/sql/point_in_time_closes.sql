SELECT trade_date, symbol, date AS bar_date, load_timestamp, close
FROM trading_days
JOIN decoded_bars ON load_timestamp <= opens_at AND date < trade_date
WHERE valid AND trade_date BETWEEN DATE '2025-11-24' AND DATE '2025-12-31'
QUALIFY row_number() OVER (
    PARTITION BY trade_date, symbol ORDER BY date DESC, load_timestamp DESC, close DESC
) = 1
