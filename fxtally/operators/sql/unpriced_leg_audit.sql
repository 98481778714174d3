SELECT currency, year_month, count(*) AS legs, count(*) FILTER (WHERE usd_volume IS NULL) AS unpriced,
       count(*) FILTER (WHERE usd_volume IS NULL) / CAST(count(*) AS DOUBLE) AS unpriced_share
FROM priced GROUP BY currency, year_month
