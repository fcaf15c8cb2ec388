SELECT (4 - bit_count(grouping(type, geoid, created_year, agency)))::INT AS depth,
       type, geoid, created_year, agency,
       count(DISTINCT sr_number) AS requests,
       count(DISTINCT sr_number) FILTER (closed_date IS NOT NULL) AS closed_requests
FROM (SELECT *, year(created_date)::INT AS created_year FROM sound_tags JOIN requests USING (sr_number))
GROUP BY ROLLUP (type, geoid, created_year, agency)
