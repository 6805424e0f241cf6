WITH {clean_readings}
SELECT run_ts::DATE AS export_day, ts, plant, type, tag, value, status FROM clean_readings
