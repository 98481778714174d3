SELECT user_id, year_month, count(*) AS legs FROM legs GROUP BY user_id, year_month
