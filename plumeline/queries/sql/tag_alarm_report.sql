WITH {full_reports}
SELECT * FROM alarms
