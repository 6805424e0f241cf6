SELECT job_name, method_name, run_ts, run_ts::DATE - 1 AS report_day FROM step_outcomes
