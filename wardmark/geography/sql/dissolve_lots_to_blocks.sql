WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.geoid AS bbl, b.geoid AS neighbour
    FROM stored_vertices a JOIN stored_vertices b USING (type, crs, x, y) WHERE type = 'LOT'
),
reached AS (
    SELECT bbl, bbl AS origin FROM layer_lots
    UNION SELECT neighbour, origin FROM reached JOIN links USING (bbl)
),
blocks AS (SELECT bbl, min(origin) AS block_id, count(*) AS block_lots FROM reached GROUP BY ALL)
SELECT * FROM blocks JOIN (
    SELECT block_id, count(DISTINCT sr_number) AS block_requests
    FROM blocks LEFT JOIN requests USING (bbl) GROUP BY ALL
) USING (block_id)
