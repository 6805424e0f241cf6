WITH {clean_readings},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ts, plant, type, tag, value, status ORDER BY run_ts) = 1 AS kept
    FROM clean_readings
)
SELECT ts::DATE AS day, type, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(DISTINCT run_ts) FILTER (kept) AS runs_after
FROM numbered GROUP BY 1, 2
