SELECT count(*) AS actual_sr FROM day_requests
