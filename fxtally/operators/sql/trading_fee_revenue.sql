SELECT currency, year_month, count(*) AS fee_legs, count(DISTINCT user_id) AS customers,
       coalesce(sum(amount), 0.0) AS fee_amount, coalesce(sum(usd), 0.0) AS usd_fees,
       count(*) FILTER (WHERE usd IS NULL) AS unpriced_legs
FROM (
    SELECT l.currency, strftime(l.timestamp_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, o.user_id,
           CASE WHEN isnan(l.balance_delta) THEN NULL ELSE -l.balance_delta END AS amount,
           CASE WHEN isnan(l.balance_delta) THEN NULL ELSE -l.balance_delta * h.rate END AS usd
    FROM (SELECT * FROM ledger_entries
          WHERE timestamp_at IS NOT NULL AND foreign_id IS NOT NULL AND starts_with(lower(trim(description)), 'trading fee')
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, timestamp_at DESC, balance_delta DESC) = 1) l
    JOIN pairs p ON p.foreign_id = l.foreign_id
    JOIN owners o ON o.account_id = l.account_id
    LEFT JOIN hourly h ON h.currency = l.currency
     AND h.hour_key = CASE
         WHEN 2 * (epoch_us(l.timestamp_at) - (epoch_us(l.timestamp_at) // 3600000000) * 3600000000) > 3600000000
              THEN epoch_us(l.timestamp_at) // 3600000000 + 1
         WHEN 2 * (epoch_us(l.timestamp_at) - (epoch_us(l.timestamp_at) // 3600000000) * 3600000000) < 3600000000
              THEN epoch_us(l.timestamp_at) // 3600000000
         ELSE epoch_us(l.timestamp_at) // 3600000000 + (epoch_us(l.timestamp_at) // 3600000000) % 2 END
) v
GROUP BY currency, year_month
