"""Read-only data quality checks for each layer, to run before or after a load."""
