SELECT a.type AS from_type, a.geoid AS from_geoid, b.type AS to_type, b.geoid AS to_geoid,
       count(*) AS shared, from_requests, count(*) / from_requests AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY type, geoid) AS from_requests FROM sound_tags) a
JOIN sound_tags b ON a.sr_number = b.sr_number AND a.type <> b.type
GROUP BY 1, 2, 3, 4, 6
