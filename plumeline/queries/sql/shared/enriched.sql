{clean_readings},
{clean_master},
enriched AS (
    SELECT ts, plant, type, tag, value, status, sub_type, threshold
    FROM clean_readings LEFT JOIN clean_master USING (type, tag)
)
