SELECT user_id, market_pair, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM activity GROUP BY ALL
