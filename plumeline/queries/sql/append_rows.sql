WITH {clean_readings}, {landed_rows}
SELECT * FROM clean_readings UNION ALL BY NAME SELECT * FROM landed_readings
