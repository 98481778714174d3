, h AS (SELECT currency, hour_key, lead(hour_key) OVER (PARTITION BY currency ORDER BY hour_key) AS next_key FROM hourly)
SELECT currency, to_timestamp((hour_key + 1) * 3600) AS gap_start, to_timestamp((next_key - 1) * 3600) AS gap_end,
       CAST(next_key - hour_key - 1 AS BIGINT) AS hours
FROM h WHERE next_key - hour_key > 1
