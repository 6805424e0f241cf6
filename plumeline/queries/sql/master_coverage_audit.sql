WITH seen AS (
    SELECT type, tag, plant, NULL AS sub_type, true AS is_data FROM readings
    UNION ALL SELECT type, tag, plant, NULL, true FROM waste
    UNION ALL SELECT type, tag, NULL, sub_type, false FROM tag_master
),
counted AS (
    SELECT type, tag, count(*) FILTER (is_data) AS data_rows, count(*) FILTER (NOT is_data) AS master_rows,
           count(DISTINCT plant) AS plants, max(sub_type) AS sub_type
    FROM seen GROUP BY 1, 2
)
SELECT * EXCLUDE (sub_type),
       CASE WHEN type IS NULL OR tag IS NULL THEN 'null_key' WHEN master_rows = 0 THEN 'unregistered'
            WHEN data_rows = 0 THEN 'silent' WHEN master_rows > 1 THEN 'duplicated'
            WHEN sub_type IS NULL THEN 'no_sub_type' WHEN sub_type = 'Waste' THEN 'waste'
            WHEN plants > 1 THEN 'shared' ELSE 'ok' END AS finding
FROM counted
