, amounts AS (
    SELECT e.foreign_id, e.currency, max(abs(e.balance_delta)) AS amount
    FROM entries e JOIN owners o ON e.account_id = o.account_id
    WHERE NOT isnan(e.balance_delta) AND NOT starts_with(coalesce(e.description, ''), 'Trading fee')
    GROUP BY ALL
), prices AS (
    SELECT f.foreign_id, f.market_pair, epoch_us(f.timestamp_at) AS us, b.amount AS base, c.amount / b.amount AS price,
           CAST(f.timestamp_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM facts f
    JOIN amounts b ON b.foreign_id = f.foreign_id AND b.currency = split_part(f.market_pair, '/', 1)
    JOIN amounts c ON c.foreign_id = f.foreign_id AND c.currency = substr(f.market_pair, instr(f.market_pair, '/') + 1)
    WHERE b.amount > 0 AND c.amount > 0
)
SELECT market_pair, day, arg_min(price, (us, foreign_id)) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (us, foreign_id)) AS close_price, sum(base) AS base_volume, count(*) AS trades
FROM prices GROUP BY market_pair, day
