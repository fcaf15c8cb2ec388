"""Dashboard views and per-district metrics."""
