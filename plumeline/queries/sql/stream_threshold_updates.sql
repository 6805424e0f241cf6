WITH {series_rows}, {thresholds},
ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY plant, type, tag ORDER BY ts, run_ts, status NULLS FIRST, value NULLS FIRST
    ) AS place
    FROM (SELECT DISTINCT * FROM series_rows)
),
edits AS (SELECT type, tag, run_ts, max(threshold) FILTER (isfinite(threshold)) AS threshold FROM tag_config GROUP BY 1, 2, 3),
moments AS (
    SELECT plant, type, tag, run_ts, max(max(place)) OVER (PARTITION BY plant, type, tag ORDER BY run_ts) AS place
    FROM (
        SELECT plant, type, tag, run_ts, place FROM ranked
        UNION ALL
        SELECT plant, type, tag, run_ts, NULL FROM edits JOIN (SELECT DISTINCT plant, type, tag FROM ranked) USING (type, tag)
    ) GROUP BY 1, 2, 3, 4
),
judged AS (
    SELECT m.plant, m.type, m.tag, m.run_ts, r.run_ts = m.run_ts AS is_fresh, r.ts, r.value,
           CASE WHEN e.run_ts IS NULL THEN t.threshold ELSE e.threshold END AS in_force,
           coalesce(r.value > in_force, false) AS alarmed
    FROM moments m
    JOIN ranked r ON (m.plant, m.type, m.tag, m.place) = (r.plant, r.type, r.tag, r.place)
    LEFT JOIN thresholds t ON m.type = t.type AND m.tag = t.tag
    ASOF LEFT JOIN edits e ON m.type = e.type AND m.tag = e.tag AND m.run_ts >= e.run_ts
)
SELECT plant, type, tag, run_ts, CASE WHEN alarmed THEN 'raised' ELSE 'cleared' END AS event,
       CASE WHEN is_fresh THEN 'reading' ELSE 'threshold' END AS cause, ts, value, in_force AS threshold
FROM judged QUALIFY alarmed <> lag(alarmed, 1, false) OVER (PARTITION BY plant, type, tag ORDER BY run_ts)
