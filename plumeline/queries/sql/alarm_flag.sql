WITH {enriched}
SELECT *, CASE WHEN value > threshold THEN 1 ELSE 0 END AS alarm_flag FROM enriched
