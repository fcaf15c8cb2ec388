WITH stored AS (SELECT * FROM sound_tags SEMI JOIN requests USING (sr_number)),
fresh AS (SELECT sr_number, type, geoid FROM tagged_requests SEMI JOIN stored USING (sr_number))
SELECT *, 'stale' AS finding FROM (SELECT * FROM stored EXCEPT SELECT * FROM fresh)
UNION ALL SELECT *, 'missing' FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stored)
