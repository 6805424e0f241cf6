WITH {points}, {thresholds}, {figures},
measured AS (
    SELECT plant, last_day(ts) AS month_end, count(DISTINCT (type, tag)) AS sensors, count(*) AS points,
           count(value) FILTER (status = 'Good') AS good_points,
           count(*) FILTER (status = 'Good' AND value > threshold) AS alarm_points
    FROM points LEFT JOIN thresholds USING (type, tag) GROUP BY 1, 2
),
weighed AS (SELECT plant, month_end, sum(value) AS waste_total FROM figures GROUP BY 1, 2)
SELECT plant, month_end, plant_code, coalesce(m.sensors, 0) AS sensors, coalesce(m.points, 0) AS points,
       coalesce(m.good_points, 0) AS good_points, coalesce(m.alarm_points, 0) AS alarm_points, waste_total
FROM measured m FULL JOIN weighed USING (plant, month_end) JOIN plants USING (plant)
