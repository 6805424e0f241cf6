WITH {points}, {clean_config},
versions AS (SELECT type, tag, run_ts, max(threshold) AS threshold FROM clean_config GROUP BY ALL),
judged AS (
    SELECT p.ts::DATE AS day, p.plant, p.type, p.tag,
           CASE WHEN p.value > v.threshold THEN 'Alarm' ELSE 'No Alarm' END AS alarm,
           date_diff('second', lag(p.ts) OVER (
               PARTITION BY p.plant, p.type, p.tag, p.ts::DATE ORDER BY p.ts
           ), p.ts) AS gap
    FROM points p ASOF LEFT JOIN versions v ON p.type = v.type AND p.tag = v.tag AND p.ts >= v.run_ts
)
SELECT day, plant, type, tag, alarm, (sum(gap) // 60)::BIGINT AS minutes FROM judged GROUP BY ALL
