WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.sr_number, b.sr_number AS neighbour
    FROM located_requests a
    JOIN (SELECT *, created_date::DATE + unnest([-1, 0, 1]) AS day FROM located_requests) b
        ON upper(a.customer_ct) = upper(b.customer_ct) AND a.created_date::DATE = b.day
    WHERE abs(date_diff('microsecond', a.created_date, b.created_date)) <= 3.6e9
      AND sqrt(pow((a.lon - b.lon) * 84400, 2) + pow((a.lat - b.lat) * 111000, 2)) <= 50
),
reached AS (
    SELECT sr_number, sr_number AS origin FROM requests
    UNION SELECT neighbour, origin FROM reached JOIN links USING (sr_number)
)
SELECT sr_number, min(origin) AS incident_id, count(*) AS incident_size FROM reached GROUP BY ALL
