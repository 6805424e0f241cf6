WITH {figures},
calendar AS (
    SELECT plant, tag, last_day(unnest(generate_series(since, until, INTERVAL 1 MONTH))) AS month_end
    FROM (
        SELECT plant, tag, date_trunc('month', min(month_end)) AS since, date_trunc('month', max(month_end)) AS until
        FROM figures GROUP BY 1, 2
    )
)
SELECT plant, tag, month_end, value, lag(value) OVER w AS previous_month, lag(value, 12) OVER w AS previous_year,
       sum(value) OVER (PARTITION BY plant, tag, year(month_end) ORDER BY month_end) AS year_to_date
FROM calendar LEFT JOIN figures USING (plant, tag, month_end)
WINDOW w AS (PARTITION BY plant, tag ORDER BY month_end)
