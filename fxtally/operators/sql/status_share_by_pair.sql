, v AS (SELECT status, market_pair, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM activity GROUP BY ALL)
SELECT status, market_pair, usd_volume,
       usd_volume / NULLIF(sum(usd_volume) OVER (PARTITION BY status), 0) AS usd_vol_pct
FROM v
