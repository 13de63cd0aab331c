-- Usable trades inside a session, with its date.
SELECT usable_trades.*, trade_date AS date
FROM usable_trades
JOIN trading_days ON ts >= opens_at AND ts < closes_at
