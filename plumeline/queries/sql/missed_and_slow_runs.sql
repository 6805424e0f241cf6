WITH runs AS (
    SELECT job_name, run_ts, time_bucket(INTERVAL 10 MINUTES, run_ts) AS slot, count(error) > 0 AS failed,
           date_diff('second', run_ts, max(processing_ts)) AS duration
    FROM step_outcomes WHERE starts_with(job_name, 'ingest') GROUP BY 1, 2
),
schedule AS (
    SELECT job_name, unnest(generate_series(since, until, INTERVAL 10 MINUTES)) AS slot
    FROM (SELECT job_name, min(slot) AS since, max(slot) AS until FROM runs GROUP BY 1)
)
SELECT job_name, slot::DATE AS run_day, count(DISTINCT slot) AS expected_slots,
       count(*) FILTER (run_ts IS NULL) AS missed_slots, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (duration > 600) AS slow_runs, max(duration) AS max_seconds
FROM schedule LEFT JOIN runs USING (job_name, slot) GROUP BY 1, 2
