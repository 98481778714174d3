SELECT year_month, max(timestamp_at) AS last_trade_at, count(*) AS trades FROM facts GROUP BY year_month
