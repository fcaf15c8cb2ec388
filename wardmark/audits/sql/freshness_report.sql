SELECT count(*) AS sr_count, min(created_date) AS earliest_created, max(created_date) AS latest_created
FROM recent_view
