WITH lives AS (SELECT * FROM lifetimes JOIN (SELECT DISTINCT sr_number, geoid FROM cd_requests) USING (sr_number)),
calendar AS (
    SELECT geoid, unnest(generate_series(DATE '2000-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS instant
    FROM districts WHERE type = 'CD'
)
SELECT calendar.geoid, instant::DATE AS month_start,
       count(sr_number) AS open_requests, min(created_date) AS oldest_created
FROM calendar
LEFT JOIN lives
    ON lives.geoid = calendar.geoid AND created_date <= instant AND coalesce(closed_date, 'infinity') > instant
GROUP BY ALL
