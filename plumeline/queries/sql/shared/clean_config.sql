clean_config AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(threshold) THEN threshold END AS threshold) FROM tag_config
)
