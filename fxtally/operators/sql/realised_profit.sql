-- Pairs every sale with the purchases whose units it takes.
, netted AS (
    SELECT user_id, currency, foreign_id, CAST(round(sum(balance_delta), 8) AS DECIMAL(28, 8)) AS units,
           min(timestamp_at) AS ts, epoch_us(min(timestamp_at)) AS us
    FROM trade_entries GROUP BY ALL HAVING round(sum(balance_delta), 8) <> 0
), rated AS (
    SELECT n.*, h.rate FROM netted n LEFT JOIN hourly h ON h.currency = n.currency AND h.hour_key =
        CASE WHEN us % 3600000000 > 1800000000 OR (us % 3600000000 = 1800000000 AND us // 3600000000 % 2 = 1)
             THEN us // 3600000000 + 1 ELSE us // 3600000000 END
), totals AS (
    SELECT *, sum(units) OVER w AS held, sum(greatest(units, 0)) OVER w AS bought, sum(greatest(-units, 0)) OVER w AS sold
    FROM rated WINDOW w AS (PARTITION BY user_id, currency ORDER BY ts, foreign_id ROWS UNBOUNDED PRECEDING)
), missing AS (
    SELECT *, greatest(0, -min(held) OVER (PARTITION BY user_id, currency ORDER BY ts, foreign_id ROWS UNBOUNDED PRECEDING)) AS short
    FROM totals
), sales AS (
    SELECT *, sold - short AS last_unit,
           short - coalesce(lag(short) OVER (PARTITION BY user_id, currency ORDER BY ts, foreign_id), 0) AS uncovered
    FROM missing
), taken AS (
    SELECT s.user_id, s.currency, s.foreign_id,
           CAST(least(s.last_unit, p.bought) - greatest(s.last_unit + s.units + s.uncovered, p.bought - p.units) AS DOUBLE) AS n,
           s.rate AS sale_rate, p.rate AS purchase_rate
    FROM sales s JOIN missing p ON p.user_id = s.user_id AND p.currency = s.currency AND p.units > 0
     AND p.bought - p.units < s.last_unit AND p.bought > s.last_unit + s.units + s.uncovered
    WHERE s.units < 0
), sums AS (
    SELECT user_id, currency, foreign_id, sum(n * sale_rate) AS proceeds, sum(n * purchase_rate) AS cost
    FROM taken WHERE sale_rate IS NOT NULL AND purchase_rate IS NOT NULL GROUP BY ALL
), months AS (
    SELECT s.user_id, s.currency, strftime(s.ts AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
           CAST(sum(-s.units) AS DOUBLE) AS units_sold, CAST(sum(s.uncovered) AS DOUBLE) AS uncovered_units,
           coalesce(sum(t.proceeds), 0) AS proceeds_usd, coalesce(sum(t.cost), 0) AS cost_usd
    FROM sales s LEFT JOIN sums t ON t.user_id = s.user_id AND t.currency = s.currency AND t.foreign_id = s.foreign_id
    WHERE s.units < 0 GROUP BY ALL
)
SELECT *, round(proceeds_usd - cost_usd, 6) AS profit_usd FROM months
