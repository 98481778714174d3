, da AS (SELECT DISTINCT * FROM accounts),
dt AS (SELECT DISTINCT * FROM trades),
codes AS (SELECT base_currency AS c FROM trades UNION SELECT counter_currency FROM trades),
checks AS (
    SELECT 'accounts' AS table_name, 'rows' AS "check", (SELECT count(*) FROM accounts) AS entries
    UNION ALL SELECT 'accounts', 'repeated_rows', (SELECT count(*) FROM accounts) - (SELECT count(*) FROM da)
    UNION ALL SELECT 'accounts', 'owner_conflicts', (SELECT count(*) FROM (SELECT id FROM accounts WHERE user_id IS NOT NULL
                                                     GROUP BY id HAVING count(DISTINCT user_id) >= 2))
    UNION ALL SELECT 'accounts', 'null_owner', (SELECT count(*) FROM da WHERE user_id IS NULL)
    UNION ALL SELECT 'trades', 'rows', (SELECT count(*) FROM trades)
    UNION ALL SELECT 'trades', 'repeated_rows', (SELECT count(*) FROM trades) - (SELECT count(*) FROM dt)
    UNION ALL SELECT 'trades', 'ids_with_variants', (SELECT count(*) FROM (SELECT id FROM dt GROUP BY id HAVING count(*) >= 2))
    UNION ALL SELECT 'trades', 'null_code', (SELECT count(*) FROM dt WHERE base_currency IS NULL OR counter_currency IS NULL)
    UNION ALL SELECT 'trades', 'odd_code', (SELECT count(*) FROM dt
                                            WHERE regexp_matches(base_currency, '[^A-Z]')
                                               OR regexp_matches(counter_currency, '[^A-Z]'))
    UNION ALL SELECT 'rates', 'rows', (SELECT count(*) FROM rates)
    UNION ALL SELECT 'rates', 'repeated_rows', (SELECT count(*) FROM rates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rates))
    UNION ALL SELECT 'rates', 'bad_price', (SELECT count(*) FROM rates WHERE average_price_per_usd IS NULL
                                            OR isnan(average_price_per_usd) OR average_price_per_usd <= 0)
    UNION ALL SELECT 'rates', 'untraded_currency', (SELECT count(*) FROM rates
                                                    WHERE currency NOT IN (SELECT c FROM codes WHERE c IS NOT NULL))
)
SELECT table_name, "check", CAST(entries AS BIGINT) AS entries FROM checks
