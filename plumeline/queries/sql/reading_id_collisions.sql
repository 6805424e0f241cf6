WITH {clean_readings}
SELECT {text_id} AS u_id, count(*) AS row_count, count(DISTINCT (plant, type, tag)) AS key_count,
       count(DISTINCT (value, status)) AS version_count,
       CASE WHEN key_count > 1 THEN 'collision' WHEN version_count > 1 THEN 'conflict' ELSE 'repeat' END AS cause
FROM clean_readings WHERE u_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
