, v AS (SELECT year_month, day, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM facts GROUP BY ALL)
SELECT year_month, day, usd_volume,
       usd_volume / NULLIF(sum(usd_volume) OVER (PARTITION BY year_month), 0) AS usd_percentage
FROM v
