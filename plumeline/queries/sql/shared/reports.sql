-- Both daily reports over the relations counted_readings and counted_master.
pair_gaps AS (
    SELECT r.ts::DATE AS day, r.plant, r.tag, r.status,
           CASE WHEN r.value > m.threshold THEN 'Alarm' ELSE 'No Alarm' END AS alarm,
           date_diff('second', lag(r.ts) OVER (
               PARTITION BY r.ts::DATE, r.tag
               ORDER BY r.ts, r.plant NULLS FIRST, r.type, r.status NULLS FIRST, r.value NULLS FIRST,
                        m.threshold NULLS FIRST
           ), r.ts) AS gap
    FROM counted_readings r JOIN counted_master m ON r.type = m.type AND r.tag = m.tag
    WHERE m.sub_type <> 'Waste' AND r.ts IS NOT NULL
),
health AS (SELECT day, plant, tag, status, (sum(gap) // 60)::BIGINT AS minutes FROM pair_gaps GROUP BY ALL),
alarms AS (SELECT day, plant, tag, alarm, (sum(gap) // 60)::BIGINT AS minutes FROM pair_gaps GROUP BY ALL),
both_reports AS (
    SELECT 'health' AS report, day, plant, tag, status AS state, minutes FROM health
    UNION ALL
    SELECT 'alarm', day, plant, tag, alarm, minutes FROM alarms
)
