WITH {full_reports},
weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, plant, tag, sum(minutes)::BIGINT AS bad_minutes,
           count(*) FILTER (minutes > 0) AS bad_days
    FROM health WHERE status = 'Bad' AND plant IS NOT NULL GROUP BY 1, 2, 3
)
SELECT week_start, plant,
       (row_number() OVER (PARTITION BY week_start, plant ORDER BY bad_minutes DESC, tag))::INT AS "position",
       tag, bad_minutes, bad_days
FROM weeks WHERE bad_minutes > 0 QUALIFY "position" <= 10
