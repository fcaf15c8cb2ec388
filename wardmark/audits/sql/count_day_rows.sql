SELECT count(*) AS count_srs FROM day_view
