-- Counts every set of pairs that some customer trades.
, held AS (
    SELECT DISTINCT user_id, market_pair FROM legs
), sets AS (
    SELECT user_id, [market_pair] AS items FROM held
    UNION ALL
    SELECT s.user_id, list_append(s.items, h.market_pair) FROM sets s JOIN held h ON h.user_id = s.user_id AND h.market_pair > s.items[-1]
), counted AS (
    SELECT items, count(*) AS n FROM sets GROUP BY items
), everyone AS (
    SELECT count(DISTINCT user_id) AS total FROM held
), common AS (
    SELECT items, n, unnest(items) AS one FROM counted, everyone WHERE len(items) > 1 AND 10 * n >= total
)
SELECT b.items AS traded_pairs, c.one AS recommended_pair, c.n AS customers, c.n / b.n AS confidence,
       (c.n / b.n) / (o.n / total) AS lift
FROM common c
JOIN counted b ON b.items = list_filter(c.items, lambda x: x <> c.one)
JOIN counted o ON o.items = [c.one], everyone
