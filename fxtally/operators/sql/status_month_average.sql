, c AS (SELECT user_id, year_month, status, avg(usd_volume) AS x FROM activity GROUP BY ALL)
SELECT year_month, status, avg(x) AS avg_monthly_status_volume, count(x) AS customers FROM c GROUP BY ALL
