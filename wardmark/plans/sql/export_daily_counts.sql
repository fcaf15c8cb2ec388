SELECT geoid, count(*) AS sr_count FROM day_view GROUP BY ALL
