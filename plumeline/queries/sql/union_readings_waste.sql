WITH {clean_readings}, {clean_waste}
SELECT * FROM clean_readings UNION ALL BY NAME SELECT * EXCLUDE (month_end) FROM clean_waste
