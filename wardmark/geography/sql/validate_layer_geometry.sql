WITH stored_edges AS (
    SELECT feature_id, x AS x1, y AS y1,
           coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
           coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
    FROM stored_vertices WINDOW ring AS (PARTITION BY feature_id, ring_no ORDER BY vertex_no)
),
each_ring AS (SELECT feature_id, unnest(rings) AS ring FROM features),
faults AS (
    SELECT feature_id, 'empty' AS fault FROM features WHERE len(rings) = 0
    UNION SELECT feature_id, 'open_ring' FROM each_ring WHERE ring[1] <> ring[-1]
    UNION SELECT feature_id, 'collapsed_ring' FROM each_ring WHERE list_unique(ring) < 3
    UNION SELECT feature_id, 'repeated_vertex' FROM each_ring
    WHERE list_bool_or([ring[i] = ring[i + 1] FOR i IN range(1, len(ring))])
    UNION SELECT feature_id, 'crossing' FROM stored_edges a JOIN stored_edges b USING (feature_id)
    WHERE ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND ((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
)
SELECT type, geoid, fault, count(*) AS features FROM faults JOIN features USING (feature_id) GROUP BY ALL
