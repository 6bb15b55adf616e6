"""Data quality checks for missing, late, duplicate or malformed data in the feed and history."""
