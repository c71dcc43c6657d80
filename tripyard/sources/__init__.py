"""Readers for CSV deliveries, monthly Parquet files, downloads and stored tables."""
