, p AS (SELECT user_id, count(DISTINCT market_pair) AS pairs FROM activity GROUP BY user_id)
SELECT pairs, count(*) AS customers FROM p GROUP BY pairs
