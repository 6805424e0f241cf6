WITH {series_rows}, {thresholds},
taken AS (
    SELECT *, value > threshold AS alarmed FROM series_rows JOIN thresholds USING (type, tag)
    WHERE status = 'Good' AND value IS NOT NULL
    QUALIFY (ts <= max(ts) OVER (
        PARTITION BY plant, type, tag ORDER BY run_ts, ts, value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT plant, type, tag, ts, CASE WHEN alarmed THEN 'raised' ELSE 'cleared' END AS event, value, threshold, run_ts
FROM taken
QUALIFY alarmed <> lag(alarmed, 1, false) OVER (PARTITION BY plant, type, tag ORDER BY ts)
