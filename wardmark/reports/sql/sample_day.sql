SELECT * FROM day_requests ORDER BY ALL NULLS FIRST LIMIT 1000
