WITH {enriched}
SELECT *, CASE WHEN value > threshold THEN 'Alarm' ELSE 'No Alarm' END AS alarm FROM enriched
