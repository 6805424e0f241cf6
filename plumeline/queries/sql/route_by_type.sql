WITH {landed_rows}
SELECT CASE WHEN is_waste THEN 'waste' ELSE 'readings' END AS target, run_ts, ts, plant, type, tag, value, status
FROM landed_rows
