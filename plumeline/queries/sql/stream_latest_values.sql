WITH {series_rows}, {thresholds}
SELECT plant, type, tag, ts, value, status, CASE WHEN value > threshold THEN 'Alarm' ELSE 'No Alarm' END AS alarm,
       max(ts) FILTER (status = 'Good') OVER (PARTITION BY plant, type, tag) AS last_good_ts
FROM series_rows LEFT JOIN thresholds USING (type, tag)
QUALIFY row_number() OVER (
    PARTITION BY plant, type, tag ORDER BY ts DESC, run_ts DESC, status DESC NULLS LAST, value DESC NULLS LAST
) = 1
