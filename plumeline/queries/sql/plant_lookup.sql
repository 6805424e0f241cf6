WITH {clean_readings}, {clean_waste}
SELECT source, ts, plant, type, tag, value, plant_abbr, plant_code
FROM (
    SELECT 'readings' AS source, * FROM clean_readings UNION ALL BY NAME SELECT 'waste' AS source, * FROM clean_waste
) LEFT JOIN plants USING (plant)
