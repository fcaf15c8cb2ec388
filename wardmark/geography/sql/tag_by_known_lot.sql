WITH usual_points AS (
    SELECT bbl, lon, lat FROM located_requests GROUP BY bbl, lon, lat
    QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY count(DISTINCT sr_number) DESC, lon, lat) = 1
)
SELECT DISTINCT sr_number, type, geoid
FROM (SELECT sr_number, bbl FROM requests ANTI JOIN located_requests USING (sr_number))
JOIN usual_points USING (bbl)
JOIN covers USING (lon, lat)
