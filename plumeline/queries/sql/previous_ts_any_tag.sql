SELECT ts, plant, type, tag,
       lag(ts) OVER (PARTITION BY ts::DATE ORDER BY ts, plant NULLS FIRST, type NULLS FIRST, tag NULLS FIRST) AS prev_ts
FROM readings WHERE ts IS NOT NULL
