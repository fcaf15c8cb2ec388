"""Structured Streaming jobs that keep tags and counts current as data arrives."""
