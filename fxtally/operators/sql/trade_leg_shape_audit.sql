, shaped AS (SELECT foreign_id, count(*) AS legs, count(DISTINCT user_id) AS owners FROM legs GROUP BY foreign_id),
legless AS (SELECT DISTINCT id AS foreign_id, 0 AS legs, 0 AS owners FROM trades
            WHERE id NOT IN (SELECT foreign_id FROM legs))
SELECT CAST(legs AS BIGINT) AS legs, CAST(owners AS BIGINT) AS owners, count(*) AS trades
FROM (SELECT * FROM shaped UNION ALL SELECT * FROM legless) GROUP BY ALL
