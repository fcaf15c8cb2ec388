WITH near AS MATERIALIZED (
    SELECT sr_number, lon, lat, geoid AS own_geoid, feature_id
    FROM cd_requests
    JOIN boxes ON lon BETWEEN west - 0.001 AND east + 0.001 AND lat BETWEEN south - 0.001 AND north + 0.001
),
offsets AS (
    SELECT sr_number, own_geoid, geoid AS neighbour, (lon - x1) * 84400 AS px, (lat - y1) * 111000 AS py,
           (x2 - x1) * 84400 AS dx, (y2 - y1) * 111000 AS dy,
           least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM near JOIN edges USING (feature_id)
    WHERE type = 'CD' AND geoid <> own_geoid
)
SELECT own_geoid AS geoid, neighbour, count(DISTINCT sr_number) AS requests
FROM offsets
WHERE sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2)) <= 25
GROUP BY ALL
