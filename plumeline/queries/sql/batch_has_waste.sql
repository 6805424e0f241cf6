SELECT run_ts, count(*) FILTER (type = 'waste') > 0 AS has_waste FROM landed GROUP BY run_ts
