WITH {points}
SELECT plant, type, tag, count(*) AS points, avg(value) AS mean_value,
       CASE WHEN min(value) = max(value) THEN 0 ELSE regr_slope(value, epoch(ts) / 86400) END AS slope_per_day,
       CASE WHEN min(value) < max(value) THEN regr_r2(value, epoch(ts) / 86400) END AS r_squared
FROM good_points GROUP BY 1, 2, 3 HAVING count(*) >= 30 AND max(ts) >= min(ts) + INTERVAL 7 DAYS
