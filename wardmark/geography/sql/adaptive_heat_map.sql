WITH points AS (SELECT DISTINCT sr_number, lon, lat FROM located_requests),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY depth, cell_x, cell_y) AS n
    FROM (
        SELECT *, floor(lon * pow(2, depth))::BIGINT AS cell_x, floor(lat * pow(2, depth))::BIGINT AS cell_y
        FROM (SELECT *, unnest(range(17))::INT AS depth FROM points)
    )
)
SELECT DISTINCT depth, cell_x, cell_y, n AS points
FROM counted
WHERE depth = 16 OR n <= 20 OR n * 1000 <= (SELECT count(*) FROM points)
QUALIFY depth = min(depth) OVER (PARTITION BY sr_number, lon, lat)
