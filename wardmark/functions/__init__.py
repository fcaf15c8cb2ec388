"""Column expressions for IDs, text, local time, planar geometry and map projections."""
