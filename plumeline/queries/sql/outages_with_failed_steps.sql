WITH {series_rows},
gaps AS (
    SELECT plant, type, tag, lag(ts) OVER w AS start_ts, ts AS end_ts, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap
    FROM (SELECT DISTINCT plant, type, tag, ts FROM series_rows)
    WINDOW w AS (PARTITION BY plant, type, tag ORDER BY ts)
),
usual AS (
    SELECT plant, type, tag, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS usual_gap
    FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2, 3
),
holes AS (SELECT * FROM gaps JOIN usual USING (plant, type, tag) WHERE gap > 1800e6 AND gap > 3 * usual_gap),
failures AS (SELECT DISTINCT * FROM step_outcomes WHERE error IS NOT NULL)
SELECT h.plant, type, tag, start_ts, end_ts, gap // 1000000 AS seconds, count(f.run_ts) AS failed_steps
FROM holes h LEFT JOIN failures f ON f.plant = h.plant AND f.run_ts > start_ts AND f.run_ts <= end_ts
GROUP BY 1, 2, 3, 4, 5, 6
