"""Reusable DataFrame operators shared by jobs and reports."""
