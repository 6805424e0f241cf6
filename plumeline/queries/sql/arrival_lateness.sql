WITH delays AS (
    SELECT ts::DATE AS day, plant, date_diff('second', ts, run_ts) AS delay, run_ts >= {deadline} AS missed
    FROM readings WHERE ts IS NOT NULL
)
SELECT day, plant, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (missed) AS missed_report,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM delays GROUP BY 1, 2
