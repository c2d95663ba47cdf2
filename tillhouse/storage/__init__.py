"""Parquet tables with atomic commits, merges, compaction and catalog registration."""
