WITH {clean_master}, {landed_rows}
SELECT CASE WHEN is_waste THEN 'waste' ELSE 'readings' END AS target, ts, plant, type, tag, value, status
FROM landed_rows
UNION ALL BY NAME SELECT 'master' AS target, * FROM clean_master
