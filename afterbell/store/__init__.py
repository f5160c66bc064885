"""Storage layer for the Parquet tables that jobs write."""
