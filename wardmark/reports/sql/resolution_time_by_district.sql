SELECT type, geoid, count(*) AS requests, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM (SELECT *, date_diff('microsecond', created_date, closed_date) / 3.6e9 AS hours FROM lifetimes)
JOIN sound_tags USING (sr_number)
WHERE hours >= 0
GROUP BY ALL
