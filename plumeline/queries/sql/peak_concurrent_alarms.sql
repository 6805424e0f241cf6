WITH {points}, {thresholds},
spans AS (
    SELECT plant, ts, least(lead(ts) OVER (PARTITION BY plant, type, tag ORDER BY ts), ts + INTERVAL 1 HOUR) AS until
    FROM good_points JOIN thresholds USING (type, tag)
    QUALIFY until IS NOT NULL AND value > threshold
),
concurrent AS (
    SELECT m.plant, m.ts, count(*) AS alarms
    FROM (SELECT DISTINCT plant, ts FROM spans) m JOIN spans s ON s.plant = m.plant AND s.ts <= m.ts AND m.ts < s.until
    GROUP BY ALL
)
SELECT plant, ts::DATE AS day, max(alarms) AS peak_alarms, first(ts ORDER BY alarms DESC, ts) AS peak_ts
FROM concurrent GROUP BY 1, 2
