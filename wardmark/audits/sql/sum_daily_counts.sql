SELECT nullif(count(*), 0) AS post_join_sr_count FROM day_view
