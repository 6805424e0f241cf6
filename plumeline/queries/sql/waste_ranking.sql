WITH {figures},
totals AS (
    SELECT year(month_end)::INT AS year, plant, tag, round(sum(value), 6) AS total
    FROM figures WHERE value > 0 GROUP BY 1, 2, 3
)
SELECT *, (row_number() OVER ranked)::INT AS "position", total / nullif(sum(total) OVER whole, 0) AS share,
       sum(total) OVER ranked / nullif(sum(total) OVER whole, 0) AS cumulative_share
FROM totals
WINDOW whole AS (PARTITION BY year, plant), ranked AS (PARTITION BY year, plant ORDER BY total DESC, tag)
