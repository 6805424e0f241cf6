WITH {points},
candidates AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, ts) + to_minutes(10 * unnest(range(7))) AS grid_ts FROM good_points
)
SELECT plant, type, tag, grid_ts, max(ts) AS source_ts, arg_max(value, ts) AS value
FROM candidates WHERE ts <= grid_ts AND grid_ts < ts + INTERVAL 1 HOUR GROUP BY 1, 2, 3, 4
