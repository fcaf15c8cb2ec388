SELECT sr_number, created_date, closed_date, lat, lon FROM day_requests
