WITH {points}, {thresholds},
gaps AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY plant, type, tag ORDER BY ts)) AS gap FROM points),
paced AS (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY plant, type, tag) AS cadence FROM gaps),
hours AS (
    SELECT plant, type, tag, threshold, date_trunc('hour', ts) AS hour_start,
           CASE WHEN 3 * count(value) FILTER (status = 'Good') >= 2 * greatest(count(*), round(3600e6 / max(cadence)))
                THEN avg(value) FILTER (status = 'Good') END AS hour_mean,
           max(cadence) AS usual_gap
    FROM paced JOIN thresholds USING (type, tag) GROUP BY 1, 2, 3, 4, 5
),
days AS (
    SELECT plant, type, tag, threshold, hour_start::DATE AS day,
           CASE WHEN max(usual_gap) > 0 AND count(hour_mean) >= 0.75 * least(24, round(86400e6 / max(usual_gap)))
                THEN round(avg(hour_mean), 9) END AS day_mean
    FROM hours GROUP BY 1, 2, 3, 4, 5
)
SELECT plant, type, tag, threshold, last_day(day) AS month_end, count(*) AS reported_days,
       count(day_mean) AS valid_days, count(*) FILTER (day_mean > threshold) AS days_over_limit,
       max(day_mean) AS highest_day_mean
FROM days GROUP BY 1, 2, 3, 4, 5
