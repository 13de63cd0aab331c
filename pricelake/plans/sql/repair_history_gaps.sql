WITH missing AS (
    SELECT symbol, trade_date AS date
    FROM (SELECT symbol, min(date) AS first, max(date) AS last FROM price_warehouse GROUP BY symbol)
    JOIN watched_symbols ON ticker = symbol
    JOIN trading_days ON trade_date BETWEEN first AND last
    EXCEPT SELECT symbol, date FROM price_warehouse
), served AS (
    SELECT ticker AS symbol, bar_ts::DATE AS date, open, high, low, close, adj_close, volume
    FROM provider_bars
    WHERE ticker NOT IN (SELECT ticker FROM provider_errors) AND volume IS NOT NULL
      AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_ts::DATE
        ORDER BY bar_ts, open DESC, high DESC, low DESC, close DESC, adj_close DESC NULLS LAST,
                 volume DESC
    ) = 1
)
SELECT symbol, date,
       CASE WHEN symbol IN (SELECT ticker FROM provider_errors) THEN 'failed'
            WHEN close IS NOT NULL THEN 'filled' ELSE 'unavailable' END AS outcome,
       open, high, low, close, adj_close, volume
FROM missing LEFT JOIN served USING (symbol, date)
