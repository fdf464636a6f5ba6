"""Entry points for running each job against a dataset folder.

Each function takes a SparkSession and a folder (see ``Dataset``) and returns a DataFrame. The folder
is never modified: jobs write to a fresh warehouse in the shared scratch folder.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as
a reference for the Spark results.
"""
