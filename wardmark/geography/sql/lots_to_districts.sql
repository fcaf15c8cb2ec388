WITH near AS (
    SELECT a.feature_id AS lot_id, b.feature_id AS district_id
    FROM boxes a JOIN boxes b
        ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
),
edge_pairs AS MATERIALIZED (
    SELECT lot_id, district_id, a.geoid AS bbl, b.type, b.geoid, a, b,
           (a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1) AS b1,
           (a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1) AS b2,
           (b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1) AS a1,
           (b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1) AS a2
    FROM near
    JOIN (SELECT *, row_number() OVER () AS id FROM edges WHERE type = 'LOT') a ON a.feature_id = lot_id
    JOIN (SELECT *, row_number() OVER () AS id FROM edges WHERE type <> 'LOT') b ON b.feature_id = district_id
    WHERE greatest(least(a.y1, a.y2), least(b.y1, b.y2)) <= least(greatest(a.y1, a.y2), greatest(b.y1, b.y2))
)
SELECT bbl, type, geoid FROM edge_pairs
WHERE a1 * a2 <= 0 AND b1 * b2 <= 0
  AND greatest(least(a.x1, a.x2), least(b.x1, b.x2)) <= least(greatest(a.x1, a.x2), greatest(b.x1, b.x2))
UNION SELECT bbl, type, geoid FROM edge_pairs GROUP BY bbl, type, geoid, a.id, district_id
HAVING count_if((b.y1 > a.y1) <> (b.y2 > a.y1) AND (a1 > 0) = (b.y2 > b.y1)) % 2 = 1
UNION SELECT bbl, type, geoid FROM edge_pairs GROUP BY bbl, type, geoid, b.id, lot_id
HAVING count_if((a.y1 > b.y1) <> (a.y2 > b.y1) AND (b1 > 0) = (a.y2 > a.y1)) % 2 = 1
