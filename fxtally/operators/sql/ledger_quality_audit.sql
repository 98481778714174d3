, d AS (SELECT DISTINCT * FROM ledger_entries),
acc AS (SELECT id, bool_or(user_id IS NOT NULL) AS has_owner FROM accounts GROUP BY id),
checks AS (
    SELECT 'rows' AS "check", (SELECT count(*) FROM ledger_entries) AS entries
    UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM ledger_entries) - (SELECT count(*) FROM d)
    UNION ALL SELECT 'ids_with_variants', (SELECT count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) >= 2))
    UNION ALL SELECT 'null_account', (SELECT count(*) FROM d WHERE account_id IS NULL)
    UNION ALL SELECT 'unknown_account', (SELECT count(*) FROM d WHERE account_id IS NOT NULL
                                          AND account_id NOT IN (SELECT id FROM accounts))
    UNION ALL SELECT 'ownerless', (SELECT count(*) FROM d JOIN acc ON acc.id = d.account_id WHERE NOT acc.has_owner)
    UNION ALL SELECT 'null_currency', (SELECT count(*) FROM d WHERE currency IS NULL)
    UNION ALL SELECT 'null_time', (SELECT count(*) FROM d WHERE timestamp_at IS NULL)
    UNION ALL SELECT 'bad_amount', (SELECT count(*) FROM d WHERE balance_delta IS NULL OR isnan(balance_delta))
    UNION ALL SELECT 'non_trade', (SELECT count(*) FROM d WHERE foreign_id IS NULL
                                    OR foreign_id NOT IN (SELECT id FROM trades))
    UNION ALL SELECT 'late', (SELECT count(*) FROM d WHERE strftime(created_at AT TIME ZONE 'UTC', '%Y-%m')
                                                     > strftime(timestamp_at AT TIME ZONE 'UTC', '%Y-%m'))
)
SELECT "check", CAST(entries AS BIGINT) AS entries FROM checks
