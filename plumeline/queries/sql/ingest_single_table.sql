WITH {clean_readings}, {clean_waste}, {landed_rows},
ever_stored AS (
    SELECT ts, plant, type, tag, value, status, '-infinity'::TIMESTAMP AS stored_by FROM clean_readings
    UNION ALL SELECT ts, plant, type, tag, value, status, '-infinity'::TIMESTAMP FROM clean_waste
    UNION ALL SELECT ts, plant, type, tag, value, status, run_ts FROM landed_readings
    UNION ALL SELECT ts, plant, type, tag, value, status, run_ts FROM landed_waste
)
SELECT * EXCLUDE (stored_by) FROM ever_stored s
WHERE NOT EXISTS (SELECT 1 FROM landed_waste poll WHERE poll.ts = s.ts AND poll.run_ts > s.stored_by)
