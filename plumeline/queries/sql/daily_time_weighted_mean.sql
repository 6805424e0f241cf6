WITH {points},
standing AS (
    SELECT *, date_diff('second', ts, least(
        lead(ts) OVER (PARTITION BY plant, type, tag ORDER BY ts), (ts::DATE + 1)::TIMESTAMP, ts + INTERVAL 1 HOUR
    )) AS weight
    FROM points
)
SELECT plant, type, tag, ts::DATE AS day, sum(weight)::BIGINT AS covered_seconds,
       sum(value * weight) / sum(weight) AS weighted_mean
FROM standing WHERE status = 'Good' AND value IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING sum(weight) > 0
