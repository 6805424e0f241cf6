WITH counted_readings AS (
    SELECT ts, value, lower(rtrim(COLUMNS(['plant', 'type', 'tag', 'status']), ' ')) FROM readings
),
folded_master AS (SELECT threshold, lower(rtrim(COLUMNS(['type', 'tag', 'sub_type']), ' ')) FROM tag_master),
counted_master AS (SELECT * FROM folded_master WHERE sub_type <> 'waste'),
{reports}
SELECT * FROM health
