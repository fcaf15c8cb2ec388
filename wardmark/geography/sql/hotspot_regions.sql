WITH RECURSIVE hot AS MATERIALIZED (
    SELECT floor(lon * 256)::BIGINT AS cell_x, floor(lat * 256)::BIGINT AS cell_y,
           count(DISTINCT sr_number) AS n
    FROM located_requests GROUP BY 1, 2 QUALIFY n >= avg(n) OVER ()
),
reached AS (
    SELECT *, [cell_x, cell_y] AS origin, n AS origin_n FROM hot
    UNION SELECT hot.*, origin, origin_n
    FROM reached r JOIN hot
        ON hot.cell_x BETWEEN r.cell_x - 1 AND r.cell_x + 1 AND hot.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1
)
SELECT cell_x, cell_y, n AS requests, min(origin)[1] AS region_x, min(origin)[2] AS region_y,
       count(*) AS region_cells, sum(origin_n)::BIGINT AS region_requests
FROM reached GROUP BY ALL
