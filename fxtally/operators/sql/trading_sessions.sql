, taken AS (
    SELECT user_id, foreign_id, min(timestamp_at) AS ts, list(DISTINCT market_pair) AS pairs FROM priced GROUP BY ALL
), volumes AS (
    SELECT foreign_id, avg(abs(usd_volume)) AS v FROM priced GROUP BY ALL
), starts AS (
    SELECT t.*, v.v FROM taken t JOIN volumes v ON v.foreign_id = t.foreign_id
), begun AS (
    SELECT s.user_id, s.ts FROM starts s
    WHERE NOT EXISTS (SELECT 1 FROM starts p WHERE p.user_id = s.user_id AND p.ts < s.ts AND p.ts > s.ts - INTERVAL 30 MINUTE)
    GROUP BY ALL
), placed AS (
    SELECT s.*, b.ts AS started_at FROM starts s ASOF JOIN begun b ON b.user_id = s.user_id AND b.ts <= s.ts
)
SELECT user_id, started_at, max(ts) AS ended_at, count(*) AS trades,
       len(list_distinct(flatten(list(pairs)))) AS market_pairs, coalesce(sum(v), 0) AS usd_volume
FROM placed GROUP BY user_id, started_at
