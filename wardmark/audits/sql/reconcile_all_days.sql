SELECT created_date::DATE AS created_day,
       count(*) AS source_rows,
       count(*) FILTER (NOT shown) AS at_midnight,
       count(*) FILTER (shown AND tags = 0) AS untagged,
       sum(if(shown AND tags > 0, tags - 1, 0))::BIGINT AS extra,
       sum(if(shown, tags, 0))::BIGINT AS dashboard_total
FROM (
    SELECT created_date, created_date::TIME <> TIME '00:00:00' AS shown,
           (SELECT count(*) FROM district_tags t WHERE t.sr_number = r.sr_number AND type = 'CD') AS tags
    FROM requests r WHERE created_date IS NOT NULL
)
GROUP BY ALL
