SELECT *, CASE
    WHEN sr_number || type || geoid IS NULL THEN 'incomplete'
    WHEN sr_number NOT IN (SELECT sr_number FROM requests) THEN 'unknown_request'
    WHEN type || '/' || geoid NOT IN (SELECT type || '/' || geoid FROM districts) THEN 'unknown_district'
    ELSE 'ok'
END AS verdict
FROM (SELECT sr_number, type, geoid, count(*) AS copies FROM district_tags GROUP BY ALL)
