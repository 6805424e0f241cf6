SELECT day, 'Process Log' AS log_type, job_name, plant, method_name, sub_sections, file,
       coalesce(o.error, 'NA') AS error,
       CASE WHEN o.error IS NULL THEN 'NA' ELSE error_loc END AS error_loc,
       CASE WHEN o.error IS NULL THEN 'passed' ELSE 'Failed' END AS status,
       processing_ts
FROM step_outcomes o
