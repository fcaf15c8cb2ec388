SELECT count(*) AS sr_count FROM recent_view
