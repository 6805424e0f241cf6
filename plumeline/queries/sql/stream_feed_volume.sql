SELECT plant, date_trunc('hour', run_ts) AS hour_start, count(*) AS row_count,
       count(*) FILTER (status = 'Good' AND isfinite(value)) AS good_rows,
       count(*) FILTER (run_ts >= {deadline}) AS missed_report,
       max(date_diff('second', ts, run_ts)) AS max_delay_seconds
FROM readings GROUP BY 1, 2
