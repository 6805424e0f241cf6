WITH {full_reports},
levels AS (
    SELECT 'day_plant' AS level, day, plant, status, minutes FROM health
    UNION ALL SELECT 'day', day, NULL, status, minutes FROM health
    UNION ALL SELECT 'plant', NULL, plant, status, minutes FROM health
    UNION ALL SELECT 'all', NULL, NULL, status, minutes FROM health
    UNION ALL SELECT 'all', NULL, NULL, NULL, 0
)
SELECT level, day, plant,
       coalesce(sum(minutes) FILTER (status = 'Good'), 0)::BIGINT AS good_minutes,
       coalesce(sum(minutes), 0)::BIGINT AS total_minutes,
       good_minutes / nullif(total_minutes, 0) AS availability
FROM levels GROUP BY 1, 2, 3
