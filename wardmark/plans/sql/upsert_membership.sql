SELECT DISTINCT sr_number, type, geoid FROM sound_staged
UNION ALL SELECT * FROM district_tags ANTI JOIN sound_staged USING (sr_number, type)
