SELECT * EXCLUDE (inserted_at) FROM newest_bars
