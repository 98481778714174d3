, netted AS (
    SELECT foreign_id AS f, currency AS c, user_id AS u, round(sum(balance_delta), 8) AS net, min(timestamp_at) AS ts
    FROM trade_entries WHERE NOT fee AND user_id <> 7 GROUP BY ALL
), passes AS (
    SELECT g.f, g.c, g.u AS giver, t.u AS taker, least(g.ts, t.ts) AS ts, least(-g.net, t.net) AS n
    FROM netted g JOIN netted t ON t.f = g.f AND t.c = g.c AND g.net < 0 AND t.net > 0
), chains AS (
    SELECT c, [giver] AS givers, [f] AS trades, ts AS started_at, ts AS ended_at, n, taker FROM passes
    UNION ALL
    SELECT h.c, list_append(h.givers, p.giver), list_append(h.trades, p.f), h.started_at, p.ts, least(h.n, p.n), p.taker
    FROM chains h JOIN passes p ON p.c = h.c AND p.giver = h.taker AND p.ts > h.ended_at
    WHERE len(h.givers) < 4 AND NOT list_contains(h.givers, p.giver) AND NOT list_contains(h.trades, p.f)
)
SELECT c AS currency, givers AS user_ids, trades AS foreign_ids, started_at, ended_at, n AS units
FROM chains WHERE taker = givers[1] AND len(givers) > 1
