"""Batch jobs that load sales through the warehouse layers and repair stored data."""
