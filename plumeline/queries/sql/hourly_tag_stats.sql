WITH {points}
SELECT plant, type, tag, date_trunc('hour', ts) AS hour_start, count(*) AS points, count(good) AS good_points,
       min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value,
       first(good ORDER BY ts) FILTER (good IS NOT NULL) AS first_value,
       last(good ORDER BY ts) FILTER (good IS NOT NULL) AS last_value
FROM (SELECT *, CASE WHEN status = 'Good' THEN value END AS good FROM points) GROUP BY 1, 2, 3, 4
