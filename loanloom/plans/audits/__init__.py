"""Data quality checks for source data that would silently distort the reports."""
