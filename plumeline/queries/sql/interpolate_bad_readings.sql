WITH {points},
unusable AS (SELECT * FROM points WHERE status IS DISTINCT FROM 'Good' OR value IS NULL)
SELECT p.plant, p.type, p.tag, p.ts, p.status, b.ts AS before_ts, a.ts AS after_ts,
       CASE WHEN a.ts <= b.ts + INTERVAL 6 HOURS
            THEN b.value + (a.value - b.value) * ((epoch_us(p.ts) - epoch_us(b.ts)) / (epoch_us(a.ts) - epoch_us(b.ts)))
       END AS estimate
FROM unusable p
ASOF LEFT JOIN good_points b ON p.plant = b.plant AND p.type = b.type AND p.tag = b.tag AND p.ts > b.ts
ASOF LEFT JOIN good_points a ON p.plant = a.plant AND p.type = a.type AND p.tag = a.tag AND p.ts < a.ts
