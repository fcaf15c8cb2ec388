SELECT sr_number, bbl, min(geoid) AS found_bbl
FROM located_requests
SEMI JOIN layer_lots USING (bbl)
LEFT JOIN (SELECT * FROM all_covers WHERE type = 'LOT') USING (lon, lat)
GROUP BY ALL HAVING bool_and(geoid IS DISTINCT FROM bbl)
