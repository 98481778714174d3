, by_scope AS (
    SELECT status AS scope, market_pair, coalesce(sum(usd_volume), 0.0) AS usd_volume
    FROM activity WHERE market_pair <> '-' GROUP BY ALL
    UNION ALL
    SELECT 'All', market_pair, coalesce(sum(usd_volume), 0.0)
    FROM activity WHERE market_pair <> '-' GROUP BY ALL
)
SELECT scope, market_pair, usd_volume FROM (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY usd_volume DESC, market_pair) AS rn FROM by_scope
) WHERE rn = 1
