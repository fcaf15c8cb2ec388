SELECT DISTINCT sr_number, type, geoid FROM surviving_changes JOIN covers USING (lon, lat)
UNION ALL SELECT * FROM district_tags ANTI JOIN request_changes USING (sr_number)
