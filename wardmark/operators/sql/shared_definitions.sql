WITH clock AS (SELECT TIMESTAMP '2025-01-20 12:00:00' AS as_of),

requests AS (
    SELECT * REPLACE (
        if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon, if(isnan(bin), NULL, bin) AS bin
    )
    FROM service_requests
),
located_requests AS (SELECT * FROM requests WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
day_requests AS (
    SELECT * FROM requests
    WHERE created_date > (SELECT as_of::DATE - 2 FROM clock)
      AND created_date < (SELECT as_of::DATE - 1 FROM clock)
),
lifetimes AS (
    SELECT sr_number, min(created_date) AS created_date, max(closed_date) AS closed_date
    FROM requests GROUP BY ALL
),

sound_tags AS (SELECT DISTINCT * FROM district_tags WHERE sr_number || type || geoid IS NOT NULL),
sound_staged AS (SELECT * FROM staged_tags WHERE sr_number || type || geoid IS NOT NULL),
day_view AS (
    SELECT sr_number, type, geoid, created_date, lat, lon
    FROM day_requests JOIN district_tags USING (sr_number)
    WHERE type = 'CD'
),
recent_view AS (
    SELECT r.sr_number, t.sr_number AS expr1, geoid, type, created_date, lat, lon
    FROM requests r JOIN district_tags t USING (sr_number)
    WHERE type = 'CD'
      AND created_date > (SELECT as_of - INTERVAL 48 HOUR FROM clock)
      AND created_date <= (SELECT as_of FROM clock)
),
surviving_changes AS (
    SELECT * FROM request_changes
    QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY change_id DESC) = 1 AND op <> 'D'
),

repair_lines AS (
    SELECT file_name, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM (
        SELECT file_name, regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
        FROM repair_files
    )
),
repair_fields AS (
    SELECT file_name, record_no, [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',(("[^"]*"|[^",])*)', 1)
    ] AS fields
    FROM repair_lines
),
repair_texts AS (
    SELECT file_name, r.record_no,
           nullif(nullif(nullif(r.fields[list_position(h.fields, 'SR_NUMBER')], ''), 'NULL'), 'NaN') AS id,
           nullif(nullif(nullif(r.fields[list_position(h.fields, 'LAT')], ''), 'NULL'), 'NaN') AS lat_text,
           nullif(nullif(nullif(r.fields[list_position(h.fields, 'LON')], ''), 'NULL'), 'NaN') AS lon_text
    FROM repair_fields h JOIN repair_fields r USING (file_name)
    WHERE h.record_no = 0 AND list_has_all(h.fields, ['SR_NUMBER', 'LAT', 'LON'])
),
repair_records AS (
    SELECT file_name, record_no, id AS sr_number, lat_text, lon_text,
           CASE WHEN lat_text SIMILAR TO '[-+. 0-9]+' THEN try_cast(lat_text AS DOUBLE) END AS lat,
           CASE WHEN lon_text SIMILAR TO '[-+. 0-9]+' THEN try_cast(lon_text AS DOUBLE) END AS lon
    FROM repair_texts WHERE record_no > 0
),

features AS MATERIALIZED (
    SELECT row_number() OVER () AS feature_id, * FROM (
        SELECT 'BID' AS type, bidid::VARCHAR AS geoid, bid AS name, crs, rings FROM layer_bid
        UNION ALL SELECT 'CBD', sdlbl, sdname, crs, rings FROM layer_cbd
        UNION ALL SELECT 'CD', boro_cd::BIGINT::VARCHAR, NULL, crs, rings FROM layer_cd
        UNION ALL SELECT 'PD', precinct::BIGINT::VARCHAR, NULL, crs, rings FROM layer_pd
        UNION ALL SELECT 'EBC', objectid::VARCHAR, NULL, crs, rings FROM layer_ebc
        UNION ALL SELECT 'LOT', bbl, NULL, crs, rings FROM layer_lots
    )
),
districts AS (SELECT DISTINCT type, geoid FROM features WHERE type <> 'LOT'),
stored_vertices AS (
    SELECT feature_id, type, geoid, crs, ring_no,
           generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring, recursive := true)
    FROM (SELECT *, generate_subscripts(rings, 1)::INT AS ring_no, unnest(rings) AS ring FROM features)
),

-- The state plane: eccentricity, cone constant, scale in feet and the radius at its origin.
conic AS (
    SELECT sqrt((2 - 1 / 298.257222101) / 298.257222101) AS e,
           [radians(40 + 40 / 60), radians(41 + 2 / 60), radians(40 + 10 / 60)] AS lats,
           [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN lats] AS ms,
           [tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2) FOR p IN lats] AS ts,
           ln(ms[1] / ms[2]) / ln(ts[1] / ts[2]) AS n,
           6378137 / 1200 * 3937 * ms[1] / (n * pow(ts[1], n)) AS k,
           k * pow(ts[3], n) AS rho0
),
-- Latitude by fixed-point iteration, which gains two digits a step.
vertices AS MATERIALIZED (
    WITH RECURSIVE steps AS (
        SELECT v.*, 0 AS step, e, radians(40.7) AS phi,
               pow(sqrt(pow(x - 984250, 2) + pow(rho0 - y, 2)) / k, 1 / n) AS t,
               degrees(atan2(x - 984250, rho0 - y) / n) - 74 AS conic_lon
        FROM stored_vertices v LEFT JOIN conic ON crs = 'EPSG:2263'
        UNION ALL
        SELECT * REPLACE (
            step + 1 AS step,
            pi() / 2 - 2 * atan(t * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2)) AS phi
        )
        FROM steps WHERE step < 7
    )
    SELECT feature_id, type, geoid, ring_no, vertex_no, x, y,
           coalesce(conic_lon, x) AS lon, coalesce(degrees(phi), y) AS lat
    FROM steps WHERE step = 7
),
edges AS MATERIALIZED (
    SELECT feature_id, type, geoid, lon AS x1, lat AS y1,
           coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS x2,
           coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS y2
    FROM vertices WINDOW ring AS (PARTITION BY feature_id, ring_no ORDER BY vertex_no)
),
boxes AS (
    SELECT feature_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM edges GROUP BY ALL
),

-- One row for each point of any input and each feature that covers it.
all_covers AS MATERIALIZED (
    SELECT lon, lat, feature_id, type, geoid
    FROM (
        SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
        FROM (
            SELECT lon, lat FROM requests
            UNION SELECT lon, lat FROM request_changes
            UNION SELECT lon, lat FROM repair_records
        )
        JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
        JOIN edges USING (feature_id)
        WHERE (y1 - lat) * (y2 - lat) <= 0
    )
    GROUP BY ALL
    HAVING bool_or(side = 0 AND (x1 - lon) * (x2 - lon) <= 0)
        OR count_if((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
),
covers AS (SELECT lon, lat, type, geoid FROM all_covers WHERE type <> 'LOT'),
tagged_requests AS (SELECT * FROM requests JOIN covers USING (lon, lat)),
cd_requests AS (SELECT * FROM tagged_requests WHERE type = 'CD')
