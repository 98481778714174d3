, d AS (SELECT DISTINCT * FROM ledger_entries WHERE currency IS NOT NULL AND timestamp_at IS NOT NULL)
SELECT currency, strftime(timestamp_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS entries,
       coalesce(sum(balance_delta) FILTER (WHERE balance_delta > 0 AND NOT isnan(balance_delta)), 0.0) AS inflow,
       coalesce(sum(balance_delta) FILTER (WHERE balance_delta < 0), 0.0) AS outflow,
       coalesce(sum(balance_delta) FILTER (WHERE balance_delta > 0 AND NOT isnan(balance_delta)), 0.0)
         + coalesce(sum(balance_delta) FILTER (WHERE balance_delta < 0), 0.0) AS net_amount
FROM d GROUP BY ALL
