SELECT f.market_pair, count(*) AS trades, count(*) FILTER (WHERE m.foreign_id IS NOT NULL) AS maker_trades,
       coalesce(sum(f.usd_volume), 0.0) AS usd_volume,
       coalesce(sum(f.usd_volume) FILTER (WHERE m.foreign_id IS NOT NULL), 0.0) AS maker_usd_volume,
       CASE WHEN coalesce(sum(f.usd_volume), 0.0) = 0 THEN NULL
            ELSE coalesce(sum(f.usd_volume) FILTER (WHERE m.foreign_id IS NOT NULL), 0.0) / sum(f.usd_volume) END AS maker_share
FROM facts f
LEFT JOIN (SELECT foreign_id FROM legs WHERE user_id = 7
           INTERSECT SELECT foreign_id FROM legs WHERE user_id <> 7) m ON m.foreign_id = f.foreign_id
GROUP BY f.market_pair
