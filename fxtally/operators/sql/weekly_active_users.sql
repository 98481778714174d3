SELECT CAST(date_trunc('week', CAST(timestamp_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       count(DISTINCT user_id) AS active_users, count(*) AS legs
FROM legs GROUP BY week_start
