-- Landed rows by route. last_polls holds the rows of each month's latest waste poll.
landed_rows AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value),
           type IS NOT DISTINCT FROM 'waste' AS is_waste,
           date_trunc('month', run_ts)::DATE - 1 AS month_end,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                     AND ts NOT LIKE '0000%'
                THEN try_cast(ts AS TIMESTAMP) END AS parsed_ts
    FROM landed
),
landed_readings AS (
    SELECT parsed_ts AS ts, plant, type, tag, value, status, run_ts
    FROM landed_rows WHERE NOT is_waste AND parsed_ts IS NOT NULL
),
landed_waste AS (
    SELECT month_end::TIMESTAMP AS ts, plant, type, tag, value, status, run_ts, month_end
    FROM landed_rows WHERE is_waste
),
last_polls AS (
    SELECT * FROM landed_waste QUALIFY run_ts = max(run_ts) OVER (PARTITION BY month_end)
)
