{log_rows}
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY day, job_name)
