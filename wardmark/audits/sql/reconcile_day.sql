SELECT nullif(count(*), 0) AS post_join_sr_count, count(*) AS count_srs,
       count(DISTINCT sr_number) AS post_join_1d_ago, (SELECT count(*) FROM day_requests) AS actual_sr
FROM day_view
