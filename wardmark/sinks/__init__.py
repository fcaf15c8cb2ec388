"""Writers for stored tables, databases and CSV exports."""
