SELECT market_pair, year_month, coalesce(sum(usd_volume), 0.0) AS usd_volume, count(*) AS rows
FROM activity GROUP BY market_pair, year_month
