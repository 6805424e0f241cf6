{series_rows},
points AS (
    SELECT * FROM series_rows
    QUALIFY row_number() OVER (
        PARTITION BY plant, type, tag, ts ORDER BY run_ts DESC, status DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
),
good_points AS (SELECT * FROM points WHERE status = 'Good' AND value IS NOT NULL),
hourly_means AS (
    SELECT plant, type, tag, date_trunc('hour', ts) AS hour_start, avg(value) AS mean FROM good_points GROUP BY ALL
)
