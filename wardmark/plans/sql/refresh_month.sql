WITH fresh AS (
    SELECT DISTINCT sr_number, type, geoid FROM tagged_requests
    WHERE year(closed_date) = 2024 AND month(closed_date) = 3
)
SELECT * FROM fresh
UNION ALL SELECT * FROM district_tags ANTI JOIN fresh USING (sr_number, type)
