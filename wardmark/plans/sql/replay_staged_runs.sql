SELECT DISTINCT sr_number, type, geoid, run_id FROM sound_staged
QUALIFY run_id = max(run_id) OVER (PARTITION BY sr_number, type)
UNION ALL SELECT *, NULL FROM district_tags ANTI JOIN sound_staged USING (sr_number, type)
