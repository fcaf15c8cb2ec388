SELECT sr_number, created_date, closed_date, lat, lon FROM requests WHERE lat IS NOT NULL
