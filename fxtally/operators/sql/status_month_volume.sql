, v AS (SELECT year_month, status, count(*) AS rows, coalesce(sum(usd_volume), 0.0) AS usd_volume
        FROM activity GROUP BY ALL)
SELECT year_month, status, rows, usd_volume,
       usd_volume / NULLIF(sum(usd_volume) OVER (PARTITION BY year_month), 0) AS share
FROM v
