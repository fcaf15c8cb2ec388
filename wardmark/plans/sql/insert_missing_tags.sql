SELECT *, false AS inserted FROM district_tags
UNION ALL
SELECT *, true FROM (SELECT sr_number, type, geoid FROM sound_staged EXCEPT SELECT * FROM district_tags)
