WITH steps AS (
    SELECT *, row_number() OVER history AS step, lead(changed_at) OVER history AS until
    FROM (SELECT DISTINCT * FROM request_changes)
    WINDOW history AS (PARTITION BY sr_number ORDER BY change_id)
),
spells AS (
    SELECT *, step - dense_rank() OVER (PARTITION BY sr_number, type, geoid ORDER BY step) AS spell
    FROM steps JOIN covers USING (lon, lat)
    WHERE op <> 'D'
)
SELECT sr_number, type, geoid, min(change_id) AS from_change_id,
       first(changed_at ORDER BY step) AS valid_from, last(until ORDER BY step) AS valid_to
FROM spells GROUP BY sr_number, type, geoid, spell
