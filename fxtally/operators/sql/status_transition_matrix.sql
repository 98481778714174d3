, moves AS (
    SELECT coalesce(cur.user_id, prev.user_id) AS user_id,
           coalesce(cur.year_month, strftime(strptime(prev.year_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m')) AS year_month,
           coalesce(prev.status, 'None') AS from_status, coalesce(cur.status, 'None') AS to_status
    FROM statuses cur FULL OUTER JOIN statuses prev
      ON prev.user_id = cur.user_id
     AND strftime(strptime(prev.year_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m') = cur.year_month
)
SELECT year_month, from_status, to_status, count(*) AS customers
FROM moves, bounds
WHERE year_month > first_m AND year_month <= last_m
GROUP BY year_month, from_status, to_status
