SELECT * FROM recent_view
