WITH {points},
centred AS (
    SELECT *, median(value) OVER w AS day_median FROM good_points
    WINDOW w AS (PARTITION BY plant, type, tag, ts::DATE) QUALIFY count(*) OVER w >= 12
)
SELECT plant, type, tag, ts, value, day_median,
       abs(value - day_median)
       / nullif(1.4826 * median(abs(value - day_median)) OVER (PARTITION BY plant, type, tag, ts::DATE), 0) AS score
FROM centred QUALIFY score > 4
