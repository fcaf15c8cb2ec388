SELECT sr_number, created_date, closed_date, lat, lon
FROM requests
WHERE year(closed_date) = 2024 AND month(closed_date) = 3
