WITH {full_reports}
SELECT * FROM health
