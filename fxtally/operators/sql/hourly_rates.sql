SELECT currency, to_timestamp(hour_key * 3600) AS hour_start, rate, quotes FROM hourly
