, v AS (SELECT market_pair, year_month, coalesce(sum(usd_volume), 0.0) AS usd_volume
        FROM activity WHERE market_pair <> '-' GROUP BY ALL)
SELECT market_pair, year_month, usd_volume,
       usd_volume / NULLIF(sum(usd_volume) OVER (PARTITION BY year_month), 0) AS usd_percentage
FROM v
