SELECT sr_number, created_date, closed_date,
       string_agg(geoid, ',' ORDER BY geoid) FILTER (type = 'BID') AS bid,
       string_agg(geoid, ',' ORDER BY geoid) FILTER (type = 'CBD') AS cbd,
       string_agg(geoid, ',' ORDER BY geoid) FILTER (type = 'CD') AS cd,
       string_agg(geoid, ',' ORDER BY geoid) FILTER (type = 'PD') AS pd,
       string_agg(geoid, ',' ORDER BY geoid) FILTER (type = 'EBC') AS ebc
FROM lifetimes LEFT JOIN sound_tags USING (sr_number)
GROUP BY ALL
