SELECT market_pair, hour, count(*) AS trades, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM facts GROUP BY ALL
