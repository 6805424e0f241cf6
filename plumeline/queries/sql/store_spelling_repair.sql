WITH {clean_readings}, {clean_waste},
everything AS (
    SELECT 'readings' AS source, * FROM clean_readings
    UNION ALL BY NAME SELECT 'waste' AS source, * FROM clean_waste
    UNION ALL BY NAME SELECT 'master' AS source, * FROM tag_master
),
cells AS (
    SELECT unnest(['plant', 'type', 'tag', 'status']) AS field, trim(unnest([plant, type, tag, status]), ' ') AS spelling
    FROM everything
),
winners AS (
    SELECT field, lower(spelling) AS folded, first(spelling ORDER BY votes DESC NULLS FIRST, spelling) AS spelling
    FROM (SELECT field, spelling, count(*) AS votes FROM cells GROUP BY ALL UNION ALL SELECT 'plant', plant, NULL FROM plants)
    GROUP BY 1, 2
),
mended AS (
    SELECT source, ts, p.spelling AS plant, y.spelling AS type, t.spelling AS tag, value, s.spelling AS status,
           [e.plant, e.type, e.tag, e.status] IS DISTINCT FROM [p.spelling, y.spelling, t.spelling, s.spelling] AS repaired
    FROM everything e
    LEFT JOIN winners p ON p.field = 'plant' AND p.folded = lower(trim(e.plant, ' '))
    LEFT JOIN winners y ON y.field = 'type' AND y.folded = lower(trim(e.type, ' '))
    LEFT JOIN winners t ON t.field = 'tag' AND t.folded = lower(trim(e.tag, ' '))
    LEFT JOIN winners s ON s.field = 'status' AND s.folded = lower(trim(e.status, ' '))
)
SELECT *, EXISTS (FROM mended m WHERE m.source = 'master' AND m.type = r.type AND m.tag = r.tag) AS registered
FROM mended r WHERE source <> 'master'
