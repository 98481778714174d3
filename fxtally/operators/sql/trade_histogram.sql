, counts AS (
    SELECT 'hour' AS timeframe, year_month, hour AS bin, count(*) AS trades FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'day', year_month, day, count(*) FROM facts GROUP BY ALL
), bounds2 AS (
    SELECT timeframe, year_month, min(bin) AS lo, max(bin) AS hi, sum(trades) AS total FROM counts GROUP BY ALL
), grid AS (
    SELECT timeframe, year_month, CAST(b AS INTEGER) AS bin, total
    FROM bounds2, generate_series(lo, hi) t(b)
)
SELECT g.timeframe, g.year_month, g.bin, CAST(coalesce(c.trades, 0) AS BIGINT) AS trades,
       coalesce(c.trades, 0) / CAST(g.total AS DOUBLE) AS probability
FROM grid g LEFT JOIN counts c ON c.timeframe = g.timeframe AND c.year_month = g.year_month AND c.bin = g.bin
