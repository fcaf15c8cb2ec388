SELECT sr_number, lon, lat FROM located_requests
