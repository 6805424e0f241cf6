WITH {landed_rows},
polls AS (
    SELECT *, lag(run_ts) OVER (PARTITION BY month_end ORDER BY run_ts) AS previous_run
    FROM (SELECT DISTINCT month_end, run_ts FROM landed_waste)
),
versions AS (
    SELECT month_end, run_ts, plant, tag, max(value) AS value
    FROM (SELECT * FROM landed_waste UNION ALL BY NAME SELECT * FROM waste)
    WHERE plant IS NOT NULL AND tag IS NOT NULL AND isfinite(value) GROUP BY ALL
),
earlier AS (
    SELECT p.run_ts, p.month_end, plant, tag, value AS old_value
    FROM polls p JOIN versions v ON v.month_end = p.month_end AND v.run_ts IS NOT DISTINCT FROM p.previous_run
),
later AS (SELECT run_ts, month_end, plant, tag, value AS new_value FROM versions WHERE run_ts IS NOT NULL)
SELECT run_ts, month_end, plant, tag,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old_value, new_value
FROM earlier FULL JOIN later USING (run_ts, month_end, plant, tag)
WHERE old_value IS DISTINCT FROM new_value
