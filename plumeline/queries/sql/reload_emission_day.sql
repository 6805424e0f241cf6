WITH {clean_readings}, {clean_master}, {landed_rows},
counted_readings AS (
    SELECT * FROM clean_readings WHERE type IS DISTINCT FROM 'Emission'
    UNION ALL BY NAME
    SELECT * FROM landed_readings WHERE type = 'Emission'
),
counted_master AS (SELECT * FROM clean_master),
{reports}
SELECT * FROM both_reports WHERE day = DATE '2024-01-31'
