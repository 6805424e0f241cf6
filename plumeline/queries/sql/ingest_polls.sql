WITH {clean_readings}, {clean_waste}, {landed_rows},
final AS (
    SELECT 'readings' AS target, ts, plant, type, tag, value, status FROM clean_readings
    UNION ALL SELECT 'readings', ts, plant, type, tag, value, status FROM landed_readings
    UNION ALL SELECT 'waste', ts, plant, type, tag, value, status FROM last_polls
    UNION ALL SELECT 'waste', ts, plant, type, tag, value, status FROM clean_waste
              WHERE month_end NOT IN (SELECT month_end FROM last_polls)
)
SELECT *, {text_id} AS u_id FROM final
