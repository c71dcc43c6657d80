"""Data sinks: lake tables registered in the catalog, and relational databases."""
