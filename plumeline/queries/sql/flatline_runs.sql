WITH {points},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY plant, type, tag ORDER BY ts)
              - row_number() OVER (PARTITION BY plant, type, tag, value ORDER BY ts) AS island
    FROM good_points
)
SELECT plant, type, tag, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, value
FROM islands GROUP BY plant, type, tag, value, island
HAVING count(*) >= 6 AND max(ts) >= min(ts) + INTERVAL 1 HOUR
