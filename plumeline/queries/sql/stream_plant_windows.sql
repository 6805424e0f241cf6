WITH {series_rows}, {thresholds},
windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(10 * unnest(range(6))) AS window_start
    FROM series_rows LEFT JOIN thresholds USING (type, tag)
    WHERE run_ts <= ts + INTERVAL 390 MINUTES
)
SELECT plant, window_start,
       count(DISTINCT (type, tag)) AS sensors,
       count(DISTINCT (type, tag)) FILTER (status = 'Bad') AS bad_sensors,
       count(DISTINCT (type, tag)) FILTER (status = 'Good' AND value > threshold) AS alarm_sensors
FROM windowed GROUP BY 1, 2
