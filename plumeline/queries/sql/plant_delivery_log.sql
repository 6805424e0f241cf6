WITH {landed_rows},
deliveries AS (
    SELECT run_ts, p.plant, count(*) AS polled, count(*) FILTER (is_waste OR parsed_ts IS NOT NULL) AS loaded
    FROM landed_rows l LEFT JOIN plants p ON l.plant = p.plant GROUP BY 1, 2
),
outcomes AS (
    SELECT run_ts, plant, 'poll_plant' AS method_name, false AS failed, polled AS row_count FROM deliveries
    UNION ALL SELECT run_ts, plant, 'load_rows', loaded < polled, loaded FROM deliveries
    UNION ALL SELECT *, 'poll_plant', true, 0
    FROM (SELECT run_ts, plants.plant FROM deliveries, plants EXCEPT SELECT run_ts, plant FROM deliveries)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY plant, method_name ORDER BY run_ts) AS passes
    FROM outcomes
)
SELECT run_ts, plant, method_name, run_ts::DATE AS day, CASE WHEN failed THEN 'Failed' ELSE 'passed' END AS status,
       row_count, count(*) FILTER (failed) OVER (PARTITION BY plant, method_name, passes ORDER BY run_ts) AS failed_streak
FROM numbered
