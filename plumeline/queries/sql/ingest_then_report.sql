WITH {clean_readings}, {clean_master}, {clean_config}, {landed_rows},
counted_readings AS (
    SELECT * FROM (SELECT * FROM clean_readings UNION ALL BY NAME SELECT * FROM landed_readings)
    WHERE ts::DATE IN (SELECT ts::DATE FROM landed_readings)
),
counted_master AS (
    SELECT * FROM (SELECT * FROM clean_config UNION ALL BY NAME SELECT * FROM clean_master)
    QUALIFY row_number() OVER (
        PARTITION BY type, tag ORDER BY run_ts DESC NULLS LAST, threshold DESC NULLS LAST, sub_type DESC NULLS LAST
    ) = 1
),
{reports}
SELECT * FROM alarms
