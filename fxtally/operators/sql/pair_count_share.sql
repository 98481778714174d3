, p AS (SELECT user_id, count(DISTINCT market_pair) AS pairs FROM activity GROUP BY user_id),
d AS (SELECT pairs, count(*) AS customers FROM p GROUP BY pairs)
SELECT pairs, customers, customers / sum(customers) OVER () AS share FROM d
