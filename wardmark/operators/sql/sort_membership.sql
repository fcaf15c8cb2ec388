SELECT row_number() OVER (ORDER BY sr_number NULLS LAST, geoid NULLS LAST, type NULLS LAST) AS position,
       sr_number, type, geoid
FROM district_tags
