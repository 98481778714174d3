, life AS (
    SELECT user_id,
           min(year_month) FILTER (WHERE status <> 'Churned') AS first_month,
           max(year_month) FILTER (WHERE status <> 'Churned') AS last_month,
           count(*) FILTER (WHERE status <> 'Churned') AS active_months,
           count(*) FILTER (WHERE status = 'Churned') AS churns,
           count(*) FILTER (WHERE status = 'Reactivated') AS reactivations
    FROM statuses GROUP BY user_id
), owned AS (
    SELECT user_id, count(*) AS trades, count(usd_volume) AS priced_trades, sum(usd_volume) AS usd_volume
    FROM facts GROUP BY user_id
)
SELECT l.user_id, first_month, last_month, active_months, churns, reactivations,
       CAST(coalesce(trades, 0) AS BIGINT) AS trades, CAST(coalesce(priced_trades, 0) AS BIGINT) AS priced_trades,
       coalesce(o.usd_volume, 0.0) AS usd_volume
FROM life l LEFT JOIN owned o USING (user_id)
