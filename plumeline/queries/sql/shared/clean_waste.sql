clean_waste AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value), month_end::TIMESTAMP AS ts FROM waste
)
