, months AS (
    SELECT strftime(unnest(generate_series(strptime(first_m, '%Y-%m'), strptime(last_m, '%Y-%m'), INTERVAL 1 MONTH)), '%Y-%m') AS m FROM bounds
)
SELECT f.m AS from_month, t.m AS to_month, count(DISTINCT a.user_id) AS customers
FROM months f JOIN months t ON t.m >= f.m LEFT JOIN active a ON a.year_month BETWEEN f.m AND t.m
GROUP BY f.m, t.m
