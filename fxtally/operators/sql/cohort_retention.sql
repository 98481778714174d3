, cohort AS (SELECT user_id, min(year_month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
grid AS (SELECT s.cohort_month, s.cohort_size, strftime(d, '%Y-%m') AS year_month
         FROM sizes s, bounds b, generate_series(strptime(s.cohort_month, '%Y-%m'), strptime(b.last_m, '%Y-%m'), INTERVAL 1 MONTH) t(d)),
act AS (SELECT c.cohort_month, a.year_month, count(*) AS active
        FROM active a JOIN cohort c USING (user_id) GROUP BY ALL)
SELECT g.cohort_month, g.year_month,
       CAST(date_diff('month', strptime(g.cohort_month, '%Y-%m'), strptime(g.year_month, '%Y-%m')) AS INTEGER) AS months_since,
       g.cohort_size, CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       coalesce(a.active, 0) / CAST(g.cohort_size AS DOUBLE) AS retention
FROM grid g LEFT JOIN act a USING (cohort_month, year_month)
