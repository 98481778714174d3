, d AS (SELECT DISTINCT * FROM ledger_entries
        WHERE timestamp_at IS NOT NULL AND balance_delta IS NOT NULL AND NOT isnan(balance_delta) AND balance_delta <> 0),
o AS (SELECT d.*, ow.user_id, epoch_us(d.timestamp_at) AS us FROM d JOIN owners ow ON ow.account_id = d.account_id
      WHERE d.foreign_id IS NULL OR d.foreign_id NOT IN (SELECT id FROM trades WHERE id IS NOT NULL)),
k AS (SELECT o.*,
             CASE WHEN 2 * (us - (us // 3600000000) * 3600000000) > 3600000000 THEN us // 3600000000 + 1
                  WHEN 2 * (us - (us // 3600000000) * 3600000000) < 3600000000 THEN us // 3600000000
                  ELSE us // 3600000000 + (us // 3600000000) % 2 END AS rate_key FROM o),
v AS (SELECT k.currency, strftime(k.timestamp_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
             CASE WHEN k.balance_delta > 0 THEN 'in' ELSE 'out' END AS direction, k.user_id,
             abs(k.balance_delta) AS amount, abs(k.balance_delta * h.rate) AS usd_amount
      FROM k LEFT JOIN hourly h ON h.currency = k.currency AND h.hour_key = k.rate_key)
SELECT currency, year_month, direction, count(*) AS entries, count(DISTINCT user_id) AS customers,
       sum(amount) AS amount, coalesce(sum(usd_amount), 0.0) AS usd_amount,
       count(*) FILTER (WHERE usd_amount IS NULL) AS unpriced
FROM v GROUP BY ALL
