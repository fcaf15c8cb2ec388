WITH counts AS (
    SELECT geoid, created_date::DATE AS day, count(DISTINCT sr_number) AS n FROM cd_requests GROUP BY ALL
),
calendar AS (
    SELECT geoid, DATE '2024-01-20' + unnest(range(366))::INT AS created_day FROM districts WHERE type = 'CD'
)
SELECT *, requests >= 5 AND requests > 3 * usual AS spike
FROM (
    SELECT calendar.geoid, created_day,
           sum(if(day = created_day, n, 0))::BIGINT AS requests,
           sum(if(created_day - day < 7, n, 0))::BIGINT AS last_7_days,
           sum(if(day < created_day AND (created_day - day) % 7 = 0, n, 0)) / 8 AS usual
    FROM calendar
    LEFT JOIN counts ON counts.geoid = calendar.geoid AND day BETWEEN created_day - 56 AND created_day
    GROUP BY ALL
)
