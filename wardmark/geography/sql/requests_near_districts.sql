WITH offsets AS (
    SELECT lon, lat, type, geoid, (lon - x1) * 84400 AS px, (lat - y1) * 111000 AS py,
           (x2 - x1) * 84400 AS dx, (y2 - y1) * 111000 AS dy,
           least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM (SELECT DISTINCT lon, lat FROM located_requests)
    JOIN boxes ON lon BETWEEN west - 0.002 AND east + 0.002 AND lat BETWEEN south - 0.002 AND north + 0.002
    JOIN edges USING (feature_id)
    WHERE type IN ('BID', 'EBC')
),
reach AS (
    SELECT lon, lat, type, geoid, true AS covered FROM covers
    UNION SELECT lon, lat, type, geoid, false FROM offsets
    WHERE sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2)) <= 150
)
SELECT type, geoid, count(DISTINCT sr_number) FILTER (covered) AS inside,
       count(DISTINCT sr_number) - inside AS nearby
FROM districts LEFT JOIN (SELECT * FROM reach JOIN requests USING (lon, lat)) USING (type, geoid)
WHERE type IN ('BID', 'EBC')
GROUP BY type, geoid
