WITH {tag_gaps}
SELECT * FROM tag_gaps
