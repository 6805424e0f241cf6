WITH {series_rows},
heard AS (
    SELECT plant, type, tag, run_ts AS last_heard_ts,
           lead(run_ts) OVER (PARTITION BY plant, type, tag ORDER BY run_ts) AS resumed_ts
    FROM (SELECT DISTINCT plant, type, tag, run_ts FROM series_rows)
)
SELECT * FROM heard
WHERE coalesce(resumed_ts, (SELECT max(run_ts) FROM series_rows)) > last_heard_ts + INTERVAL 24 HOURS
