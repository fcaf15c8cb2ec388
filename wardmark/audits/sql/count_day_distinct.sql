SELECT count(DISTINCT sr_number) AS post_join_1d_ago FROM day_view
