SELECT * FROM newest_bars ANTI JOIN price_warehouse USING (symbol, date)
