"""Predefined entry points that run the jobs and reports against a directory of stored tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
output use a fresh scratch lake. Where a plan can be expressed in SQL, an adjacent ``*_SQL`` constant
holds the equivalent DuckDB query, and the tests assert that both return the same rows.
"""
