WITH on_time AS (
    WITH counted_readings AS (SELECT * FROM readings WHERE run_ts < {deadline}),
    counted_master AS (SELECT * FROM tag_master),
    {reports}
    SELECT * FROM health
),
complete AS (WITH {full_reports} SELECT * FROM health)
SELECT n.day, n.plant, n.tag, n.status, CASE WHEN o.day IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.minutes AS old_minutes, n.minutes
FROM complete n LEFT JOIN on_time o
  ON n.day = o.day AND n.tag = o.tag AND n.plant IS NOT DISTINCT FROM o.plant AND n.status IS NOT DISTINCT FROM o.status
WHERE o.day IS NULL OR o.minutes IS DISTINCT FROM n.minutes
