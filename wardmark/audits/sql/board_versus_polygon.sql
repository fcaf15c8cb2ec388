SELECT *, requests / sum(requests) OVER (PARTITION BY community_board) AS share,
       row_number() OVER (PARTITION BY community_board ORDER BY requests DESC, geoid) = 1 AS is_main
FROM (
    SELECT community_board, geoid, count(DISTINCT sr_number) AS requests
    FROM cd_requests WHERE community_board IS NOT NULL GROUP BY ALL
)
