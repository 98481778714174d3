SELECT year_month, day, coalesce(sum(usd_volume), 0.0) AS usd_volume, count(*) AS trades FROM facts GROUP BY ALL
