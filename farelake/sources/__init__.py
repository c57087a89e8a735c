"""Data sources: Bronze files, the lake's Parquet tables, and snapshots of both."""
