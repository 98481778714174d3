, v AS (SELECT market_pair, year_month, coalesce(sum(usd_volume), 0.0) AS usd_volume
        FROM activity WHERE market_pair <> '-' GROUP BY ALL)
SELECT c.market_pair, c.year_month, c.usd_volume, p.usd_volume AS prev_usd_volume,
       (c.usd_volume - p.usd_volume) / NULLIF(p.usd_volume, 0) AS growth
FROM v c LEFT JOIN v p ON p.market_pair = c.market_pair
 AND p.year_month = strftime(strptime(c.year_month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m')
