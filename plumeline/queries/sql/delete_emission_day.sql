WITH {clean_readings}
SELECT * FROM clean_readings WHERE (type = 'Emission' AND ts::DATE = DATE '2024-01-15') IS NOT TRUE
