, c AS (SELECT id, count(DISTINCT user_id) AS owners, min(user_id) AS first_user, max(user_id) AS last_user
        FROM accounts WHERE user_id IS NOT NULL GROUP BY id HAVING count(DISTINCT user_id) >= 2),
d AS (SELECT account_id, count(*) AS n FROM (SELECT DISTINCT * FROM ledger_entries) GROUP BY account_id)
SELECT c.id, c.owners, c.first_user, c.last_user, CAST(coalesce(d.n, 0) AS BIGINT) AS ledger_rows
FROM c LEFT JOIN d ON d.account_id = c.id
