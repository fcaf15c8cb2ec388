SELECT DISTINCT sr_number, type, geoid FROM requests JOIN all_covers USING (lon, lat) WHERE type = 'LOT'
