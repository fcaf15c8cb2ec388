SELECT max(created_date) AS latest_created FROM recent_view
