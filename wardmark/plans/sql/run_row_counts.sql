WITH taken AS (SELECT lon, lat FROM requests WHERE closed_date > (SELECT as_of - INTERVAL 90 DAY FROM clock))
SELECT count(*) AS request_rows,
       count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS point_rows,
       (SELECT count(*) FROM taken JOIN covers USING (lon, lat)) AS tag_rows
FROM taken
