"""Data subject erasure and access requests."""
