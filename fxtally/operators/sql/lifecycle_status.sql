SELECT user_id, year_month, status FROM statuses
