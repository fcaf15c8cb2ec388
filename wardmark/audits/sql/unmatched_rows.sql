SELECT r.*, t.sr_number AS tag_sr_number, type, geoid
FROM service_requests r LEFT JOIN district_tags t ON r.sr_number = t.sr_number
WHERE NOT isnan(lat) AND type IS NULL
