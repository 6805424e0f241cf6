WITH {landed_rows}
SELECT run_ts, plant, type, tag, ts, coalesce(l.parsed_ts, try_strptime(ts, '%d/%m/%Y %H:%M')) AS parsed_ts
FROM landed_rows l
