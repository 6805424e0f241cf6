WITH tries AS (
    SELECT job_name, method_name, plant, run_ts, count(error) > 0 AS failed FROM step_outcomes GROUP BY 1, 2, 3, 4
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER w AS streak, lead(run_ts) OVER w AS next_run
    FROM tries WINDOW w AS (PARTITION BY job_name, method_name, plant ORDER BY run_ts)
)
SELECT job_name, method_name, plant, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS attempts,
       last(next_run ORDER BY run_ts) AS recovered_run_ts
FROM numbered WHERE failed GROUP BY job_name, method_name, plant, streak HAVING count(*) >= 2
