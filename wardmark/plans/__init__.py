"""Batch jobs that write data: refreshes, backfills, repairs and table maintenance."""
