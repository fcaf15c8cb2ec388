SELECT created_date::DATE AS created_day, geoid, count(DISTINCT sr_number) AS requests
FROM (
    SELECT sr_number, created_date, lon, lat FROM requests ANTI JOIN request_changes USING (sr_number)
    UNION ALL SELECT sr_number, created_date, lon, lat FROM surviving_changes
)
JOIN covers USING (lon, lat)
WHERE type = 'CD' AND created_date IS NOT NULL
GROUP BY ALL
