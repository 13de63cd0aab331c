SELECT * FROM newest_bars
