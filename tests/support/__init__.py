"""Shared test data builders and brute-force reference checks. All requests, districts and files are synthetic."""
