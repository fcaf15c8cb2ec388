SELECT min(created_date) AS earliest_created FROM recent_view
