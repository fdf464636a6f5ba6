"""Business reports on sales data."""
