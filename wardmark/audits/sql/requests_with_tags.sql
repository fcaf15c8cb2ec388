SELECT r.sr_number, created_date, closed_date, lat, lon, t.sr_number AS tag_sr_number, type, geoid
FROM requests r LEFT JOIN district_tags t ON r.sr_number = t.sr_number
