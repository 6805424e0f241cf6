WITH {points}, {thresholds},
marked AS (
    SELECT *, lag(value > threshold, 1, false) OVER w AS was_above,
           count(*) FILTER (value <= 0.95::DOUBLE * threshold) OVER w AS clearings
    FROM good_points JOIN thresholds USING (type, tag) WHERE threshold > 0
    WINDOW w AS (PARTITION BY plant, type, tag ORDER BY ts)
),
raises AS (
    SELECT *, row_number() OVER (PARTITION BY plant, type, tag, clearings ORDER BY ts) = 1 AS first_since_clear
    FROM marked WHERE value > threshold AND NOT was_above
)
SELECT plant, type, tag, ts::DATE AS day, count(*) AS plain_raises,
       count(*) FILTER (first_since_clear) AS deadband_raises
FROM raises GROUP BY 1, 2, 3, 4
