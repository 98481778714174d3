, c AS (SELECT user_id, year_month, status, avg(usd_volume) AS x FROM activity GROUP BY ALL),
m AS (SELECT year_month, status, avg(x) AS status_mean, count(x) AS customers FROM c GROUP BY ALL),
b AS (SELECT m.year_month, m.status_mean,
             100.0 * count(*) FILTER (WHERE round(c.x, 9) < round(m.status_mean, 9)) / NULLIF(m.customers, 0) AS pct_below
      FROM m JOIN c ON c.year_month = m.year_month AND c.status = m.status
      WHERE m.status = 'Returning' AND m.status_mean IS NOT NULL
      GROUP BY m.year_month, m.status_mean, m.customers)
SELECT count(*) AS months, avg(status_mean) AS mean_status_mean, avg(pct_below) AS mean_pct_below FROM b
