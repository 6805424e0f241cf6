config_records AS (
    SELECT file_name, translate(line, chr(13) || chr(10), '  ') AS line,
           '("(?:[^"]|"")*"|[^",]*)' AS field
    FROM config_lines
),
config_fields AS (
    SELECT *, regexp_full_match(line, pattern) AS well_formed,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN [regexp_extract(line, pattern, 1), regexp_extract(line, pattern, 2),
                      regexp_extract(line, pattern, 3), regexp_extract(line, pattern, 4)]] AS fields
    FROM (SELECT *, '^' || concat_ws(',', field, field, field, field) || '$' AS pattern FROM config_records)
    WHERE line NOT IN ('', 'type,tag,sub_type,threshold')
),
config_rows AS (
    SELECT file_name,
           well_formed AND regexp_full_match(coalesce(fields[4], '0'), '-?[0-9]+(\.[0-9]+)?') AS valid,
           CASE WHEN valid THEN fields[1] END AS type,
           CASE WHEN valid THEN fields[2] END AS tag,
           CASE WHEN valid THEN fields[3] END AS sub_type,
           CASE WHEN valid THEN fields[4]::DOUBLE END AS threshold,
           CASE WHEN NOT valid THEN line END AS bad_line
    FROM config_fields
)
