, v AS (SELECT user_id, year_month, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM facts GROUP BY ALL)
SELECT year_month, CAST(rn AS INTEGER) AS rank, user_id, usd_volume FROM (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY usd_volume DESC, user_id) AS rn FROM v
) WHERE rn <= 10
