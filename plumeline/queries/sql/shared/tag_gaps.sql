tag_gaps AS (
    SELECT ts, plant, type, tag, status,
           date_diff('second', lag(ts) OVER w, ts) AS gap_seconds,
           date_diff('minute', lag(ts) OVER w, ts) AS gap_minutes
    FROM readings WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY ts::DATE, tag ORDER BY ts, plant NULLS FIRST, type NULLS FIRST, status NULLS FIRST)
)
