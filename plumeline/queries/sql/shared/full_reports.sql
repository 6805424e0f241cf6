{clean_readings},
{clean_master},
counted_readings AS (SELECT * FROM clean_readings),
counted_master AS (SELECT * FROM clean_master),
{reports}
