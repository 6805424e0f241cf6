WITH {landed_rows}, {thresholds},
versions AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM (SELECT *, unnest([false, true]) AS is_new FROM readings
          UNION ALL BY NAME SELECT *, true AS is_new FROM landed_readings)
    WHERE plant IS NOT NULL AND ts IS NOT NULL
),
points AS (
    SELECT * FROM versions QUALIFY row_number() OVER (
        PARTITION BY is_new, plant, type, tag, ts ORDER BY run_ts DESC, status DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
),
numbered AS (
    SELECT *, count(*) FILTER (value <= threshold) OVER w AS episode, lead(ts) OVER w AS next_ts
    FROM points JOIN thresholds USING (type, tag) WHERE status = 'Good' AND value IS NOT NULL
    WINDOW w AS (PARTITION BY is_new, plant, type, tag ORDER BY ts)
),
episodes AS (
    SELECT is_new, plant, type, tag, min(ts) AS start_ts, count(*) AS points, max(value) AS peak_value,
           last(next_ts ORDER BY ts) AS cleared_ts
    FROM numbered WHERE value > threshold GROUP BY is_new, plant, type, tag, episode
),
differing AS (SELECT * EXCLUDE (is_new), bool_or(is_new) AS is_new FROM episodes GROUP BY ALL HAVING count(*) = 1)
SELECT plant, type, tag, start_ts,
       CASE WHEN count(*) OVER same = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'deleted' END AS change,
       points, peak_value, cleared_ts
FROM differing WINDOW same AS (PARTITION BY plant, type, tag, start_ts) QUALIFY is_new OR change = 'deleted'
