SELECT user_id, year_month, max(status) AS status, count(*) AS trades,
       count(*) FILTER (WHERE usd_volume IS NULL) AS unpriced_trades,
       coalesce(sum(usd_volume), 0.0) AS usd_volume
FROM facts GROUP BY user_id, year_month
