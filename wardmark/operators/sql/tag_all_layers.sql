SELECT sr_number, type, geoid FROM tagged_requests
