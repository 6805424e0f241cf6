thresholds AS (SELECT type, tag, min(threshold) AS threshold FROM tag_master WHERE isfinite(threshold) GROUP BY ALL)
