WITH located AS (
    SELECT geoid, sr_number, count(closed_date) = 0 AS is_open
    FROM day_requests JOIN covers USING (lon, lat) WHERE type = 'CD' GROUP BY ALL
)
SELECT geoid,
       (SELECT count(*) FROM located WHERE geoid = d.geoid) AS sr_count,
       (SELECT count(*) FROM located WHERE geoid = d.geoid AND is_open) AS still_open,
       (SELECT count(DISTINCT sr_number) FROM day_view WHERE geoid = d.geoid) AS stored_count
FROM districts d WHERE type = 'CD'
