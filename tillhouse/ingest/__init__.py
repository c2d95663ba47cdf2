"""Bronze ingestion jobs that load source rows and files unchanged and exactly once."""
