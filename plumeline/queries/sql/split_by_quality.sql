WITH {clean_readings}
SELECT CASE WHEN status = 'Good' THEN 'good' ELSE 'bad' END AS target, ts, tag, value, plant FROM clean_readings
