SELECT year_month, avg(usd_volume) AS avg_monthly_volume FROM activity GROUP BY year_month
