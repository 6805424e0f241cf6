clean_readings AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value) FROM readings
)
