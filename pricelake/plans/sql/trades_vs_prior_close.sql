SELECT trade_id, ticker, ts, price, date AS prior_date, close AS prior_close,
       price / close AS price_ratio
FROM (SELECT *, ts::DATE AS day FROM usable_trades)
ASOF LEFT JOIN (SELECT symbol, date, close FROM current_bars WHERE isfinite(close) AND close > 0)
    ON ticker = symbol AND day > date
