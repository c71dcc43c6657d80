"""Read-only analytical queries on trips. Each report takes DataFrames and returns a DataFrame."""
