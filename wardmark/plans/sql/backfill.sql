WITH fresh AS (
    SELECT DISTINCT sr_number, type, geoid, year(closed_date) || '-' || month(closed_date) AS period
    FROM tagged_requests
    WHERE year(closed_date) BETWEEN 2000 AND 2024
    QUALIFY rank() OVER (PARTITION BY sr_number, type ORDER BY date_trunc('month', closed_date) DESC) = 1
)
SELECT * FROM fresh
UNION ALL SELECT *, NULL FROM district_tags ANTI JOIN fresh USING (sr_number, type)
