, d AS (
    SELECT 'market_pair' AS dimension, market_pair AS value, timestamp_at FROM facts
    UNION ALL SELECT 'year_month', year_month, timestamp_at FROM facts
    UNION ALL SELECT 'status', status, timestamp_at FROM facts
    UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), timestamp_at FROM facts
)
SELECT dimension, value, min(timestamp_at) AS first_seen, count(*) AS trades
FROM d WHERE value IS NOT NULL GROUP BY dimension, value
