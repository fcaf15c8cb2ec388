"""Readers for Parquet datasets, databases, boundary files and repair CSV files."""
