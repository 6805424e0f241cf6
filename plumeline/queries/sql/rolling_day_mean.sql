WITH {points}, {thresholds}
SELECT plant, type, tag, hour_start, count(*) OVER w AS hours, avg(mean) OVER w AS rolling_mean,
       avg(mean) OVER w / nullif(threshold, 0) AS threshold_ratio
FROM hourly_means LEFT JOIN thresholds USING (type, tag)
WINDOW w AS (
    PARTITION BY plant, type, tag ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW
)
