WITH {full_reports}
SELECT * FROM both_reports WHERE day = DATE '2024-01-15'
