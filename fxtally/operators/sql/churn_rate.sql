, months AS (
    SELECT strftime(d, '%Y-%m') AS year_month
    FROM bounds, generate_series(strptime(first_m, '%Y-%m'), strptime(last_m, '%Y-%m'), INTERVAL 1 MONTH) t(d)
), counts AS (
    SELECT m.year_month,
           count(s.status) FILTER (WHERE s.status = 'Churned') AS churned,
           count(s.status) FILTER (WHERE s.status <> 'Churned') AS active
    FROM months m LEFT JOIN statuses s ON s.year_month = m.year_month GROUP BY m.year_month
)
SELECT year_month, CAST(churned AS BIGINT) AS churned, CAST(active AS BIGINT) AS active,
       CASE WHEN year_month = (SELECT first_m FROM bounds) THEN NULL
            ELSE churned / NULLIF(CAST(active AS DOUBLE), 0) END AS churn_rate
FROM counts
