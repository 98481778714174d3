, c AS (SELECT user_id, year_month, status, avg(usd_volume) AS x FROM activity GROUP BY ALL),
s AS (SELECT year_month, status, avg(x) AS avg_monthly_status_volume FROM c GROUP BY ALL),
mo AS (SELECT year_month, avg(usd_volume) AS avg_monthly_volume FROM activity GROUP BY ALL)
SELECT c.user_id, c.year_month, c.status, c.x AS avg_client_volume, s.avg_monthly_status_volume,
       mo.avg_monthly_volume, strftime(strptime(c.year_month, '%Y-%m'), '%b %Y') AS month_label
FROM c JOIN s USING (year_month, status) JOIN mo USING (year_month)
