, volumes AS (
    SELECT market_pair, year_month, coalesce(sum(usd_volume), 0) AS v FROM activity WHERE market_pair <> '-' GROUP BY ALL
), series AS (
    SELECT p.market_pair, m.month, coalesce(v.v, 0) AS v
    FROM (SELECT DISTINCT market_pair FROM volumes) p,
         (SELECT strftime(unnest(generate_series(strptime(min(year_month), '%Y-%m'), strptime(max(year_month), '%Y-%m'), INTERVAL 1 MONTH)), '%Y-%m') AS month FROM volumes) m
    LEFT JOIN volumes v ON v.market_pair = p.market_pair AND v.year_month = m.month
), means AS (
    SELECT c.market_pair, c.month AS cut, avg(s.v) FILTER (s.month < c.month) AS b, avg(s.v) FILTER (s.month >= c.month) AS a, avg(s.v) AS m
    FROM series c JOIN series s ON s.market_pair = c.market_pair GROUP BY ALL
), cuts AS (
    SELECT m.market_pair, m.cut, m.b, m.a, sum((s.v - CASE WHEN s.month < m.cut THEN m.b ELSE m.a END) ** 2) AS rest, sum((s.v - m.m) ** 2) AS whole
    FROM means m JOIN series s ON s.market_pair = m.market_pair WHERE m.b IS NOT NULL GROUP BY ALL HAVING min(s.v) < max(s.v)
), best AS (
    SELECT *, row_number() OVER (PARTITION BY market_pair ORDER BY cut) AS n
    FROM (SELECT *, min(rest) OVER (PARTITION BY market_pair) AS least FROM cuts) WHERE rest * (1 - 1e-9) <= least
)
SELECT p.market_pair, b.cut AS shift_month, b.b AS mean_before, b.a AS mean_after, 1 - b.least / b.whole AS explained
FROM (SELECT DISTINCT market_pair FROM series) p LEFT JOIN best b ON b.market_pair = p.market_pair AND b.n = 1
