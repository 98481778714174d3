, quotes AS (
    SELECT currency, reference_at, max(average_price_per_usd) AS price FROM rates
    WHERE average_price_per_usd > 0 AND NOT isnan(average_price_per_usd) GROUP BY ALL
), valued AS (
    SELECT e.foreign_id, e.user_id, e.balance_delta AS d, abs(e.balance_delta) * q.price AS v
    FROM trade_entries e ASOF LEFT JOIN quotes q ON q.currency = e.currency AND q.reference_at <= e.timestamp_at
), sides AS (
    SELECT foreign_id, user_id,
           CASE WHEN count(*) FILTER (d < 0 AND v IS NULL) = 0 THEN sum(v) FILTER (d < 0) END AS given_usd,
           CASE WHEN count(*) FILTER (d > 0 AND v IS NULL) = 0 THEN sum(v) FILTER (d > 0) END AS received_usd
    FROM valued GROUP BY ALL
)
SELECT *, round(given_usd - received_usd, 6) AS cost_usd FROM sides
