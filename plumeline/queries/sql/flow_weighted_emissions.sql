WITH {points},
emissions AS (
    SELECT *, regexp_replace(tag, '\.[^.]*$', '.FLOW') AS flow_tag
    FROM good_points WHERE type = 'Emission' AND contains(tag, '.')
),
paired AS (
    SELECT c.*, f.value AS flow
    FROM emissions c ASOF JOIN emissions f ON c.plant = f.plant AND c.flow_tag = f.tag AND c.ts >= f.ts
    WHERE c.tag <> c.flow_tag AND c.ts <= f.ts + INTERVAL 2 HOURS
)
SELECT plant, type, tag, ts::DATE AS day, count(*) AS points, avg(value * flow) AS mean_load,
       sum(value * flow) / nullif(sum(flow), 0) AS flow_weighted_mean
FROM paired GROUP BY 1, 2, 3, 4
