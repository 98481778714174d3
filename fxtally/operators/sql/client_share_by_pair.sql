, v AS (SELECT user_id, market_pair, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM activity GROUP BY ALL)
SELECT user_id, market_pair, usd_volume,
       usd_volume / NULLIF(sum(usd_volume) OVER (PARTITION BY user_id), 0) AS usd_vol_pct
FROM v
