, cmv AS (SELECT user_id, year_month, coalesce(sum(usd_volume), 0.0) AS usd_volume FROM facts GROUP BY ALL),
tot AS (SELECT year_month, sum(usd_volume) AS total FROM cmv GROUP BY ALL),
ch AS (SELECT user_id, year_month, strftime(strptime(year_month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m') AS prior_month
       FROM statuses WHERE status = 'Churned')
SELECT ch.year_month, count(*) AS churned, coalesce(sum(cmv.usd_volume), 0.0) AS prior_usd_volume,
       coalesce(sum(cmv.usd_volume), 0.0) / NULLIF(max(tot.total), 0) AS prior_share
FROM ch LEFT JOIN cmv ON cmv.user_id = ch.user_id AND cmv.year_month = ch.prior_month
LEFT JOIN tot ON tot.year_month = ch.prior_month
GROUP BY ch.year_month
