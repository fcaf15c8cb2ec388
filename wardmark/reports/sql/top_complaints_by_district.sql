SELECT type, geoid,
       (row_number() OVER (PARTITION BY type, geoid ORDER BY requests DESC, complaint))::INT AS place,
       complaint, requests, requests / sum(requests) OVER (PARTITION BY type, geoid) AS share
FROM (
    SELECT type, geoid, trim(upper(customer_ct), ' ') AS complaint, count(DISTINCT sr_number) AS requests
    FROM tagged_requests WHERE complaint <> '' GROUP BY ALL
)
QUALIFY place <= 5
