SELECT run_ts, plant, type, tag, date_trunc('month', run_ts)::DATE - 1 AS month_end FROM landed
