SELECT ticker, request_period, load_timestamp, status, bar_count, error FROM read_payloads
