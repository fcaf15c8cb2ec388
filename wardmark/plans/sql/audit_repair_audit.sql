SELECT sr_number, count(DISTINCT type || '/' || geoid) AS tags_added, tags_added = 0 AS still_untagged
FROM (SELECT * FROM requests ANTI JOIN district_tags USING (sr_number) WHERE lat IS NOT NULL)
LEFT JOIN covers USING (lon, lat)
GROUP BY sr_number
