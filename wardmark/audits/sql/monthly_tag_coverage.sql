SELECT month_start, type, count(DISTINCT sr_number) AS requests,
       count(DISTINCT sr_number) FILTER (geoid IS NOT NULL) AS tagged, tagged / requests AS share
FROM (
    SELECT sr_number, date_trunc('month', closed_date)::DATE AS month_start,
           unnest(['BID', 'CBD', 'CD', 'PD', 'EBC']) AS type
    FROM located_requests WHERE closed_date IS NOT NULL
)
LEFT JOIN sound_tags USING (sr_number, type)
GROUP BY month_start, type
