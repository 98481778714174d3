SELECT user_id, year_month, status, avg(usd_volume) AS avg_client_volume, count(*) AS rows
FROM activity GROUP BY ALL
