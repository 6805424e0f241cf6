WITH {clean_readings}, {clean_waste}
SELECT run_ts::DATE AS export_day, ts, plant, type, tag, value, status FROM clean_readings
UNION ALL SELECT month_end + 1, ts, plant, type, tag, value, status FROM clean_waste
