SELECT sr_number, bbl,
       max(sqrt(pow((lon - usual_lon) * 84400, 2) + pow((lat - usual_lat) * 111000, 2))) AS distance_m,
       usual_lon, usual_lat
FROM (
    SELECT *, median(lon) OVER lot AS usual_lon, median(lat) OVER lot AS usual_lat
    FROM (SELECT DISTINCT sr_number, bbl, lon, lat FROM located_requests WHERE bbl IS NOT NULL)
    WINDOW lot AS (PARTITION BY bbl) QUALIFY count(*) OVER lot >= 3
)
GROUP BY ALL HAVING distance_m > 500
