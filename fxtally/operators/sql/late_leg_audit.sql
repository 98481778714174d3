, d AS (SELECT DISTINCT * FROM ledger_entries WHERE timestamp_at IS NOT NULL)
SELECT strftime(timestamp_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS entries,
       count(*) FILTER (WHERE created_at >= (date_trunc('month', timestamp_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH) AT TIME ZONE 'UTC') AS late_entries,
       CAST(floor(max(epoch_us(created_at) - epoch_us(timestamp_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL
