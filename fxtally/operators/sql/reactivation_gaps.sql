, g AS (
    SELECT s.user_id,
           CAST(date_diff('month', strptime((SELECT max(p.year_month) FROM active p
                                              WHERE p.user_id = s.user_id AND p.year_month < s.year_month), '%Y-%m'),
                          strptime(s.year_month, '%Y-%m')) - 1 AS INTEGER) AS gap_months
    FROM statuses s WHERE s.status = 'Reactivated'
)
SELECT gap_months, count(*) AS reactivations, count(DISTINCT user_id) AS customers FROM g GROUP BY gap_months
