WITH {clean_readings}, {clean_master},
counted_readings AS (
    SELECT * FROM clean_readings WHERE run_ts < {deadline} AND {deadline} <= (SELECT max(run_ts) FROM readings)
),
counted_master AS (SELECT * FROM clean_master),
{reports}
SELECT * FROM both_reports
