WITH {landed_rows},
firsts AS (
    SELECT * FROM landed_readings
    QUALIFY row_number() OVER (
        PARTITION BY plant, type, tag, ts ORDER BY run_ts, status NULLS FIRST, value NULLS FIRST
    ) = 1
)
SELECT 'readings' AS target, run_ts, ts, plant, type, tag, value, status
FROM firsts f ANTI JOIN readings r
  ON f.ts = r.ts AND f.plant IS NOT DISTINCT FROM r.plant AND f.type IS NOT DISTINCT FROM r.type
     AND f.tag IS NOT DISTINCT FROM r.tag
UNION ALL
SELECT 'waste', run_ts, ts, plant, type, tag, value, status FROM last_polls
