SELECT * FROM recent_view ORDER BY ALL NULLS FIRST LIMIT 2000
