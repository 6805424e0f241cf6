WITH {landed_rows}
SELECT run_ts,
       count(*) AS total_rows,
       count(*) FILTER (is_waste) AS waste_rows,
       count(*) FILTER (ok) AS accepted,
       count(*) FILTER (NOT is_waste AND ts IS NULL) AS missing_ts,
       count(*) FILTER (NOT is_waste AND ts IS NOT NULL AND NOT ok) AS malformed_ts,
       count(*) FILTER (ok AND (plant IS NULL OR plant NOT IN (SELECT plant FROM plants))) AS unknown_plant,
       count(*) FILTER (ok AND value IS NULL) AS missing_value,
       max(month_end) FILTER (is_waste) AS waste_month
FROM (SELECT *, NOT is_waste AND parsed_ts IS NOT NULL AS ok FROM landed_rows)
GROUP BY run_ts
