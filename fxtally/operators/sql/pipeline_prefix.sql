-- DuckDB statement of the trading pipeline over views named accounts,
-- ledger_entries, trades and rates.  Written with set logic rather than the
-- window functions the Spark plan uses, so the two can check each other.
WITH RECURSIVE hourly AS (
    SELECT currency,
           epoch_us(reference_at) // 3600000000 AS hour_key,
           avg(average_price_per_usd) AS rate,
           count(*) AS quotes
    FROM rates
    WHERE average_price_per_usd IS NOT NULL AND NOT isnan(average_price_per_usd)
    GROUP BY currency, hour_key
),
entries AS (
    SELECT DISTINCT * FROM ledger_entries WHERE timestamp_at IS NOT NULL
),
owners AS (
    SELECT id AS account_id, user_id
    FROM (SELECT DISTINCT * FROM accounts)
    WHERE user_id IS NOT NULL
),
pairs AS (
    SELECT id AS foreign_id, base_currency || '/' || counter_currency AS market_pair
    FROM (SELECT DISTINCT * FROM trades)
    WHERE base_currency IS NOT NULL AND counter_currency IS NOT NULL
),
raw_legs AS (
    SELECT e.foreign_id, o.user_id, e.currency, e.balance_delta, e.timestamp_at, p.market_pair,
           epoch_us(e.timestamp_at) AS us
    FROM entries e
    JOIN pairs p ON e.foreign_id = p.foreign_id
    JOIN owners o ON e.account_id = o.account_id
),
legs AS (
    SELECT l.*,
           strftime(l.timestamp_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
           CAST(day(l.timestamp_at AT TIME ZONE 'UTC') AS INTEGER) AS day,
           CAST(hour(l.timestamp_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
           CASE WHEN 2 * (us - (us // 3600000000) * 3600000000) > 3600000000 THEN us // 3600000000 + 1
                WHEN 2 * (us - (us // 3600000000) * 3600000000) < 3600000000 THEN us // 3600000000
                ELSE us // 3600000000 + (us // 3600000000) % 2 END AS rate_key
    FROM raw_legs l
),
priced AS (
    SELECT l.*,
           CASE WHEN isnan(l.balance_delta) THEN NULL ELSE l.balance_delta * h.rate END AS usd_volume
    FROM legs l
    LEFT JOIN hourly h ON h.currency = l.currency AND h.hour_key = l.rate_key
),
active AS (
    SELECT DISTINCT user_id, year_month FROM legs
),
bounds AS (
    SELECT min(year_month) AS first_m, max(year_month) AS last_m FROM active
),
active_status AS (
    SELECT a.user_id, a.year_month,
           CASE WHEN a.year_month = b.first_m
                  OR EXISTS (SELECT 1 FROM active p WHERE p.user_id = a.user_id
                             AND p.year_month = strftime(strptime(a.year_month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m'))
                THEN 'Returning'
                WHEN NOT EXISTS (SELECT 1 FROM active p WHERE p.user_id = a.user_id AND p.year_month < a.year_month)
                THEN 'New'
                ELSE 'Reactivated' END AS status
    FROM active a, bounds b
),
churned AS (
    SELECT a.user_id,
           strftime(strptime(a.year_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m') AS year_month,
           'Churned' AS status
    FROM active a, bounds b
    WHERE a.year_month < b.last_m
      AND NOT EXISTS (SELECT 1 FROM active n WHERE n.user_id = a.user_id
                      AND n.year_month = strftime(strptime(a.year_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m'))
),
statuses AS (
    SELECT * FROM active_status UNION ALL SELECT * FROM churned
),
ranked_legs AS (
    SELECT p.*, row_number() OVER (PARTITION BY foreign_id ORDER BY timestamp_at, user_id, market_pair) AS rn,
           avg(abs(usd_volume)) OVER (PARTITION BY foreign_id) AS trade_volume
    FROM priced p
),
facts AS (
    SELECT r.foreign_id, r.timestamp_at, r.year_month, r.day, r.hour, r.user_id, s.status,
           r.market_pair, r.trade_volume AS usd_volume
    FROM ranked_legs r
    JOIN active_status s ON s.user_id = r.user_id AND s.year_month = r.year_month
    WHERE r.rn = 1
),
activity_rows AS (
    SELECT timestamp_at, year_month, day, hour, user_id, status, market_pair, usd_volume FROM facts
    UNION ALL
    SELECT CAST(NULL AS TIMESTAMPTZ), year_month, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), user_id,
           'Churned', '-', 0.0
    FROM churned
),
activity AS (
    SELECT timestamp_at, year_month, day, hour, user_id, status, market_pair, min(usd_volume) AS usd_volume
    FROM activity_rows
    GROUP BY timestamp_at, year_month, day, hour, user_id, status, market_pair, round(usd_volume, 9)
)
, trade_entries AS (
    SELECT e.foreign_id, o.user_id, e.currency, e.balance_delta, e.timestamp_at,
           coalesce(starts_with(e.description, 'Trading fee'), false) AS fee
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, account_id DESC NULLS LAST,
              currency DESC NULLS LAST, balance_delta DESC NULLS LAST, timestamp_at DESC NULLS LAST,
              foreign_id DESC NULLS LAST, description DESC NULLS LAST) AS n
          FROM ledger_entries) e
    JOIN (SELECT DISTINCT account_id, user_id FROM owners) o ON o.account_id = e.account_id
    WHERE n = 1 AND e.currency IS NOT NULL AND e.timestamp_at IS NOT NULL AND e.balance_delta IS NOT NULL
      AND NOT isnan(e.balance_delta) AND e.foreign_id IN (SELECT foreign_id FROM legs)
)
