WITH {enriched},
gaps AS (
    SELECT ts::DATE AS day, plant, tag, status, CASE WHEN value > threshold THEN 'Alarm' ELSE 'No Alarm' END AS alarm,
           date_diff('second', lag(ts) OVER (
               PARTITION BY ts::DATE, plant, type, tag
               ORDER BY ts, status NULLS FIRST, value NULLS FIRST, threshold NULLS FIRST
           ), ts) AS gap
    FROM enriched WHERE sub_type <> 'Waste' AND ts IS NOT NULL
)
SELECT day, plant, tag, status, alarm, sum(gap)::BIGINT AS seconds FROM gaps GROUP BY ALL
