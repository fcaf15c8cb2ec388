SELECT type, geoid, ring_no, vertex_no, lon, lat FROM vertices
