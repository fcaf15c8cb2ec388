SELECT * FROM service_requests
WHERE NOT isnan(lat) AND sr_number NOT IN (SELECT sr_number FROM district_tags)
