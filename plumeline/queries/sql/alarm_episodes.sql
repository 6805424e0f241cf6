WITH {points}, {thresholds},
numbered AS (
    SELECT *, count(*) FILTER (value <= threshold) OVER w AS episode, lead(ts) OVER w AS next_ts
    FROM good_points JOIN thresholds USING (type, tag)
    WINDOW w AS (PARTITION BY plant, type, tag ORDER BY ts)
)
SELECT plant, type, tag, min(ts) AS start_ts, max(ts) AS last_ts, last(next_ts ORDER BY ts) AS cleared_ts,
       count(*) AS points, threshold, max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_ts
FROM numbered WHERE value > threshold GROUP BY plant, type, tag, threshold, episode
