WITH RECURSIVE cases AS (
    SELECT list(DISTINCT sub_type || CASE WHEN status = 'Bad' THEN ':Bad' ELSE ':Alarm' END) AS shown
    FROM readings JOIN tag_master USING (type, tag)
    WHERE plant IS NOT NULL AND ts IS NOT NULL AND contains(tag, '.') AND sub_type <> 'Waste'
      AND (status = 'Bad' OR status = 'Good' AND isfinite(value) AND isfinite(threshold) AND value > threshold)
    GROUP BY plant, regexp_replace(tag, '\.[^.]*$', ''), date_trunc('hour', ts)
),
subsets AS (
    SELECT shown, [item] AS items FROM cases, unnest(shown) AS one(item)
    UNION ALL
    SELECT shown, list_append(items, item) FROM subsets, unnest(shown) AS one(item) WHERE item > items[-1]
),
frequent AS (
    SELECT items, count(*) AS cases FROM subsets GROUP BY 1
    HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM cases)
)
SELECT array_to_string(others.items, '|') AS antecedent, consequent, whole.cases, whole.cases / others.cases AS confidence,
       confidence * (SELECT count(*) FROM cases) / alone.cases AS lift
FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
JOIN frequent others ON others.items = [item FOR item IN whole.items IF item <> consequent]
JOIN frequent alone ON alone.items = [consequent]
