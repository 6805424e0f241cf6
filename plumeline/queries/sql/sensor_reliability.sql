WITH {points},
steps AS (
    SELECT *, status IS NOT DISTINCT FROM 'Bad' AS down, lag(status IS NOT DISTINCT FROM 'Bad') OVER w AS was_down,
           date_diff('second', lag(ts) OVER w, ts) AS gap
    FROM points WINDOW w AS (PARTITION BY plant, type, tag ORDER BY ts)
),
totals AS (
    SELECT plant, type, tag,
           count(*) FILTER (down AND NOT was_down) AS failures,
           count(*) FILTER (was_down AND NOT down) AS repairs,
           coalesce(sum(gap) FILTER (NOT down), 0)::BIGINT AS up_seconds,
           coalesce(sum(gap) FILTER (down), 0)::BIGINT AS down_seconds
    FROM steps GROUP BY ALL
)
SELECT *, up_seconds / nullif(failures, 0) AS mtbf_seconds, down_seconds / nullif(repairs, 0) AS mttr_seconds
FROM totals
