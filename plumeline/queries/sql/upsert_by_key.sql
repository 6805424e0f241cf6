-- Late readings only add groups, so every on-time row is updated and the full report remains.
WITH {full_reports}
SELECT * FROM health
