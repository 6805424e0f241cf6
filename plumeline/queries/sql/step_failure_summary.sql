WITH outcomes AS (
    SELECT *, count(*) OVER (PARTITION BY day, method_name, plant) AS tried FROM (SELECT DISTINCT * FROM step_outcomes)
)
SELECT day, method_name, plant, regexp_replace(error, '[0-9]+', '#', 'g') AS error_family, count(*) AS failures,
       count(DISTINCT job_name) AS jobs, min(processing_ts) AS first_ts, max(processing_ts) AS last_ts,
       count(*) / max(tried) AS failure_rate
FROM outcomes WHERE error IS NOT NULL GROUP BY 1, 2, 3, 4
