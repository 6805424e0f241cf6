WITH {tag_gaps}
SELECT * EXCLUDE (gap_minutes) FROM tag_gaps
