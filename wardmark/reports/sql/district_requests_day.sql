SELECT * FROM day_view
