WITH {points},
means AS (SELECT *, regexp_replace(tag, '\.[^.]*$', '') AS station FROM hourly_means WHERE contains(tag, '.'))
SELECT plant, type, a.tag AS tag_a, b.tag AS tag_b, count(*) AS hours,
       CASE WHEN max(a.mean) - min(a.mean) >= 1e-9 AND max(b.mean) - min(b.mean) >= 1e-9
            THEN corr(a.mean, b.mean) END AS correlation
FROM means a JOIN means b USING (plant, type, station, hour_start)
WHERE a.tag < b.tag GROUP BY 1, 2, 3, 4 HAVING count(*) >= 24
