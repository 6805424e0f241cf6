figures AS (
    SELECT plant, tag, last_day(month_end) AS month_end, max(value) AS value
    FROM waste WHERE plant IS NOT NULL AND tag IS NOT NULL AND isfinite(value) GROUP BY 1, 2, 3
)
