SELECT sr_number, type, count(*) AS stored_rows, count(DISTINCT geoid) AS districts,
       string_agg(DISTINCT geoid, ',' ORDER BY geoid) AS geoids
FROM district_tags
WHERE type IN ('CD', 'PD') AND sr_number || geoid IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
