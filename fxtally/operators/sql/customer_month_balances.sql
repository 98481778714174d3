, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, account_id DESC NULLS LAST,
            currency DESC NULLS LAST, balance_delta DESC NULLS LAST, timestamp_at DESC NULLS LAST) AS n
        FROM ledger_entries)
    WHERE n = 1 AND currency IS NOT NULL AND timestamp_at IS NOT NULL AND balance_delta IS NOT NULL AND NOT isnan(balance_delta)
), owned AS (
    SELECT o.user_id, l.currency, l.balance_delta, date_trunc('month', l.timestamp_at AT TIME ZONE 'UTC') AS month
    FROM latest l JOIN (SELECT DISTINCT account_id, user_id FROM owners) o ON o.account_id = l.account_id
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM owned
), started AS (
    SELECT user_id, currency, min(month) AS first_month FROM owned GROUP BY ALL
), held AS (
    SELECT s.user_id, s.currency, m.month, round((
        SELECT sum(o.balance_delta) FROM owned o WHERE o.user_id = s.user_id AND o.currency = s.currency AND o.month <= m.month), 8) AS balance
    FROM started s JOIN months m ON m.month >= s.first_month
), closing AS (
    SELECT m.month, h.currency, arg_max(h.rate, h.hour_key) AS rate
    FROM months m JOIN hourly h ON h.hour_key * 3600000000 < epoch_us(m.month + INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT h.user_id, h.currency, strftime(h.month, '%Y-%m') AS year_month, h.balance, h.balance * c.rate AS usd_value
FROM held h LEFT JOIN closing c ON c.month = h.month AND c.currency = h.currency
