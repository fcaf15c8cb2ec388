WITH fresh AS (
    SELECT DISTINCT sr_number, type, geoid FROM tagged_requests
    WHERE closed_date > (SELECT as_of - INTERVAL 90 DAY FROM clock)
)
SELECT * FROM fresh
UNION ALL SELECT * FROM district_tags ANTI JOIN fresh USING (sr_number, type)
