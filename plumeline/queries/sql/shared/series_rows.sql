series_rows AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM readings WHERE plant IS NOT NULL AND type IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL
)
