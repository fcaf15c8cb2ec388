WITH stranded AS (SELECT DISTINCT sr_number, lon, lat FROM located_requests ANTI JOIN cd_requests USING (sr_number)),
offsets AS (
    SELECT sr_number, geoid, (lon - x1) * 84400 AS px, (lat - y1) * 111000 AS py,
           (x2 - x1) * 84400 AS dx, (y2 - y1) * 111000 AS dy,
           least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM stranded JOIN edges ON type = 'CD'
),
distances AS (
    SELECT sr_number, geoid, min(sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2))) AS metres
    FROM offsets GROUP BY sr_number, geoid
    QUALIFY metres <= min(metres) OVER (PARTITION BY sr_number) + 0.001
)
SELECT sr_number, if(min(metres) <= 1000, min(geoid), NULL) AS geoid,
       if(min(metres) <= 1000, min(metres), NULL) AS distance_m
FROM distances GROUP BY sr_number
