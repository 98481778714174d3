, firsts AS (
    SELECT user_id, year_month, market_pair FROM (
        SELECT user_id, year_month, market_pair,
               row_number() OVER (PARTITION BY user_id, year_month ORDER BY timestamp_at, market_pair) AS rn
        FROM facts) WHERE rn = 1
)
SELECT s.year_month, f.market_pair AS first_pair, count(*) AS new_customers
FROM statuses s LEFT JOIN firsts f ON f.user_id = s.user_id AND f.year_month = s.year_month
WHERE s.status = 'New'
GROUP BY s.year_month, f.market_pair
