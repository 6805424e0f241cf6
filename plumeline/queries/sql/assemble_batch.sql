WITH {clean_config}, {landed_rows}
SELECT 'readings' AS target, * FROM landed_readings
UNION ALL BY NAME SELECT 'waste' AS target, * EXCLUDE (month_end) FROM landed_waste
UNION ALL BY NAME SELECT 'master' AS target, * FROM clean_config
