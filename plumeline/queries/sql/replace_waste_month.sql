WITH {clean_waste}, {landed_rows}
SELECT month_end, plant, type, tag, value, status FROM last_polls
UNION ALL
SELECT month_end, plant, type, tag, value, status FROM clean_waste
WHERE month_end NOT IN (SELECT month_end FROM last_polls)
