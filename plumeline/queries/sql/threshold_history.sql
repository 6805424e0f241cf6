WITH {clean_config},
settings AS (
    SELECT * FROM clean_config WHERE type IS NOT NULL AND tag IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY type, tag, run_ts ORDER BY threshold DESC NULLS LAST, sub_type DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM settings WINDOW w AS (PARTITION BY type, tag ORDER BY run_ts)
    QUALIFY lag(run_ts) OVER w IS NULL OR lag(sub_type) OVER w IS DISTINCT FROM sub_type
         OR lag(threshold) OVER w IS DISTINCT FROM threshold
)
SELECT type, tag, (row_number() OVER v)::INT AS version, sub_type, threshold, run_ts AS valid_from,
       lead(run_ts) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY type, tag ORDER BY run_ts)
