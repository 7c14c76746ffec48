"""Data quality checks for records lost or corrupted during fetch, upload or load."""
