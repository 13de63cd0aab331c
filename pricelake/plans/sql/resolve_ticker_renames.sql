SELECT *, hops IS NULL AS in_loop,
       (SELECT count(DISTINCT date) FROM price_warehouse WHERE symbol = present_names.ticker)
           AS stored_dates
FROM present_names
