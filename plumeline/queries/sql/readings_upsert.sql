WITH {clean_readings}, {landed_rows}
SELECT plant, type, tag, ts, value, status, run_ts
FROM (SELECT * FROM clean_readings UNION ALL BY NAME SELECT * FROM landed_readings)
WHERE plant IS NOT NULL AND type IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY plant, type, tag, ts ORDER BY run_ts DESC, status DESC NULLS LAST, value DESC NULLS LAST
) = 1
