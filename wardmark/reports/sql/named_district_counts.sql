SELECT type, regexp_replace(geoid, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS geoid,
       bool_or(sr_number IS NULL) AS known, min(name) AS name, count(DISTINCT sr_number) AS requests
FROM (SELECT type, geoid, name FROM features UNION ALL BY NAME SELECT * FROM sound_tags)
WHERE type IN ('BID', 'CBD', 'CD', 'PD')
GROUP BY 1, 2
