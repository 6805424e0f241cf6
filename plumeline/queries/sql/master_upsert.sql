WITH {clean_master}, {clean_config},
kept AS (
    SELECT * FROM clean_master WHERE type IS NOT NULL AND tag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, tag ORDER BY threshold DESC NULLS LAST, sub_type DESC NULLS LAST) = 1
),
incoming AS (
    SELECT * FROM clean_config WHERE type IS NOT NULL AND tag IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY type, tag ORDER BY run_ts DESC, threshold DESC NULLS LAST, sub_type DESC NULLS LAST
    ) = 1
)
SELECT type, tag,
       CASE WHEN i.tag IS NULL THEN k.sub_type ELSE i.sub_type END AS sub_type,
       CASE WHEN i.tag IS NULL THEN k.threshold ELSE i.threshold END AS threshold,
       CASE WHEN k.tag IS NULL THEN 'inserted'
            WHEN i.tag IS NULL THEN 'unchanged'
            WHEN i.sub_type IS DISTINCT FROM k.sub_type OR i.threshold IS DISTINCT FROM k.threshold THEN 'updated'
            ELSE 'unchanged' END AS change
FROM kept k FULL JOIN incoming i USING (type, tag)
