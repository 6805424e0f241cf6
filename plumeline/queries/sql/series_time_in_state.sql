WITH {points}, {thresholds},
gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY plant, type, tag, ts::DATE ORDER BY ts), ts) AS gap
    FROM points LEFT JOIN thresholds USING (type, tag)
)
SELECT plant, type, tag, ts::DATE AS day, status, CASE WHEN value > threshold THEN 'Alarm' ELSE 'No Alarm' END AS alarm,
       count(*) AS points, coalesce(sum(gap), 0)::BIGINT AS seconds
FROM gaps GROUP BY ALL
