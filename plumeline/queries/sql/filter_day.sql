WITH {clean_readings}
SELECT * FROM clean_readings WHERE ts::DATE = DATE '2024-01-15'
