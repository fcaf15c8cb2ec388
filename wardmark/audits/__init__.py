"""Data quality checks for stored tags and their source requests."""
