WITH {points},
marked AS (
    SELECT *, lag(status) OVER w IS DISTINCT FROM 'Calibrating' OR date_diff('second', lag(ts) OVER w, ts) > 172800 AS opens
    FROM points WINDOW w AS (PARTITION BY plant, type, tag ORDER BY ts)
),
calibrating AS (
    SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY plant, type, tag ORDER BY ts) AS start_ts
    FROM marked WHERE status = 'Calibrating'
)
SELECT p.plant, p.type, p.tag, start_ts, a.ts AS resumed_ts, count(*) AS points,
       date_diff('second', start_ts, a.ts) AS seconds_out, max(a.value - b.value) AS shift
FROM calibrating p
ASOF LEFT JOIN good_points b ON p.plant = b.plant AND p.type = b.type AND p.tag = b.tag AND p.ts > b.ts
ASOF LEFT JOIN good_points a ON p.plant = a.plant AND p.type = a.type AND p.tag = a.tag AND p.ts < a.ts
GROUP BY p.plant, p.type, p.tag, start_ts, a.ts
