, c AS (SELECT user_id, year_month, status, avg(usd_volume) AS x FROM activity GROUP BY ALL),
st AS (SELECT year_month, status, count(x) AS n, min(x) AS lo, max(x) AS hi,
              stddev_samp(x) * pow(count(x), -0.2) AS h
       FROM c WHERE x IS NOT NULL GROUP BY ALL HAVING count(x) >= 2 AND max(x) > min(x)),
g AS (SELECT st.*, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 500.0 AS value
      FROM st, range(500) t(i))
SELECT g.year_month, g.status, g.point, g.value,
       avg(exp(-0.5 * pow((g.value - c.x) / g.h, 2))) / (g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM g JOIN c ON c.year_month = g.year_month AND c.status = g.status AND c.x IS NOT NULL
GROUP BY g.year_month, g.status, g.point, g.value, g.h
