WITH {points}, {thresholds},
pending AS (
    SELECT type, tag, CASE WHEN isfinite(threshold) THEN threshold END AS new_threshold FROM tag_config
    QUALIFY row_number() OVER (PARTITION BY type, tag ORDER BY run_ts DESC, new_threshold DESC NULLS LAST) = 1
),
daily AS (
    SELECT plant, type, tag, threshold AS old_threshold, new_threshold, ts::DATE AS day, count(*) AS n,
           count(*) FILTER (value > threshold) AS n_old, count(*) FILTER (value > new_threshold) AS n_new
    FROM good_points JOIN pending USING (type, tag) LEFT JOIN thresholds USING (type, tag)
    WHERE threshold IS DISTINCT FROM new_threshold GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT plant, type, tag, old_threshold, new_threshold, sum(n)::BIGINT AS points, sum(n_old)::BIGINT AS old_alarms,
       sum(n_new)::BIGINT AS new_alarms, count(*) FILTER ((n_old > 0) <> (n_new > 0)) AS changed_days
FROM daily GROUP BY 1, 2, 3, 4, 5
