SELECT sr_number, created_date, closed_date, lat, lon
FROM requests
WHERE closed_date > (SELECT as_of - INTERVAL 90 DAY FROM clock)
