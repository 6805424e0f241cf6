WITH {series_rows},
filled AS (
    SELECT plant, type, tag, ts::DATE AS day, count(DISTINCT time_bucket(INTERVAL 10 MINUTES, ts)) AS n,
           count(DISTINCT time_bucket(INTERVAL 10 MINUTES, ts)) FILTER (status = 'Good' AND value IS NOT NULL) AS n_good
    FROM series_rows GROUP BY 1, 2, 3, 4
),
calendar AS (
    SELECT plant, type, tag, best, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT plant, type, tag, max(n) AS best, min(day) AS since, max(day) AS until FROM filled GROUP BY 1, 2, 3)
)
SELECT plant, type, tag, day, coalesce(n, 0) AS slots, coalesce(n_good, 0) AS good_slots,
       coalesce(n, 0) / best AS completeness
FROM calendar LEFT JOIN filled USING (plant, type, tag, day)
