"""End-to-end jobs: each reads a source, validates it, writes tables and reports the result."""
