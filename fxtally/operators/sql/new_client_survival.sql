, firsts AS (
    SELECT user_id, year_month, arg_min(market_pair, (timestamp_at, market_pair)) AS first_pair FROM facts GROUP BY ALL
), followed AS (
    SELECT s.user_id, f.first_pair, c.left_in IS NOT NULL AS lost,
           date_diff('month', strptime(s.year_month, '%Y-%m'), strptime(coalesce(c.left_in, b.last_m), '%Y-%m')) AS months
    FROM statuses s
    LEFT JOIN firsts f ON f.user_id = s.user_id AND f.year_month = s.year_month
    LEFT JOIN (SELECT user_id, min(year_month) AS left_in FROM churned GROUP BY ALL) c ON c.user_id = s.user_id, bounds b
    WHERE s.status = 'New'
), spans AS (
    SELECT first_pair, unnest(range(1, max(months) + 1)) AS k FROM followed GROUP BY first_pair
), risks AS (
    SELECT s.first_pair, s.k, count(*) AS at_risk, count(*) FILTER (f.lost AND f.months = s.k) AS churned
    FROM spans s JOIN followed f ON f.first_pair IS NOT DISTINCT FROM s.first_pair AND f.months >= s.k GROUP BY ALL
)
SELECT first_pair, CAST(k AS INTEGER) AS months_since, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY first_pair ORDER BY k) AS survival
FROM risks
