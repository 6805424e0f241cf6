WITH RECURSIVE {points},
stretches AS (
    SELECT plant, type, tag, list(ts) OVER w AS times, list(value) OVER w AS levels FROM good_points
    WINDOW w AS (PARTITION BY plant, type, tag ORDER BY ts ROWS 7 PRECEDING)
    QUALIFY count(*) OVER w = 8 AND min(value) OVER w < max(value) OVER w
),
links AS (
    SELECT DISTINCT plant, type, a.tag, b.tag AS other
    FROM stretches a JOIN stretches b USING (plant, type, times, levels) WHERE a.tag <> b.tag
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.plant, r.type, r.tag, l.other FROM reachable r JOIN links l
      ON l.plant = r.plant AND l.type = r.type AND l.tag = r.other
)
SELECT plant, type, tag, min(other) AS group_tag, count(*) AS group_size FROM reachable GROUP BY 1, 2, 3
