SELECT sr_number, lon, lat, type, geoid FROM cd_requests
