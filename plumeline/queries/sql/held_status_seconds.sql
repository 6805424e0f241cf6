WITH {points},
held AS (
    SELECT *, date_trunc('second', ts) AS since,
           date_trunc('second', least(
               lead(ts) OVER (PARTITION BY plant, type, tag ORDER BY ts), ts + INTERVAL 1 HOUR
           )) AS until,
           (ts::DATE + 1)::TIMESTAMP AS midnight
    FROM points
),
pieces AS (
    SELECT plant, type, tag, ts::DATE AS day, status, date_diff('second', since, least(until, midnight)) AS length
    FROM held
    UNION ALL
    SELECT plant, type, tag, ts::DATE + 1, status, date_diff('second', midnight, until) FROM held
)
SELECT plant, type, tag, day, status, sum(length)::BIGINT AS seconds FROM pieces WHERE length > 0 GROUP BY ALL
