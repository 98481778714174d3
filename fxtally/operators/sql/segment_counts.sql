, months AS (
    SELECT strftime(d, '%Y-%m') AS year_month
    FROM bounds, generate_series(strptime(first_m, '%Y-%m'), strptime(last_m, '%Y-%m'), INTERVAL 1 MONTH) t(d)
), counts AS (
    SELECT year_month,
           count(*) FILTER (WHERE status = 'New') AS new,
           count(*) FILTER (WHERE status = 'Returning') AS "returning",
           count(*) FILTER (WHERE status = 'Reactivated') AS reactivated,
           count(*) FILTER (WHERE status = 'Churned') AS churned
    FROM statuses GROUP BY year_month
)
SELECT m.year_month,
       CAST(coalesce(new, 0) + coalesce("returning", 0) + coalesce(reactivated, 0) AS BIGINT) AS active,
       CAST(coalesce(new, 0) AS BIGINT) AS new, CAST(coalesce("returning", 0) AS BIGINT) AS "returning",
       CAST(coalesce(reactivated, 0) AS BIGINT) AS reactivated, CAST(coalesce(churned, 0) AS BIGINT) AS churned
FROM months m LEFT JOIN counts c ON c.year_month = m.year_month
