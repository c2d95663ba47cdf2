"""Data quality checks for unique and foreign keys, feeds, order rules, SCD Type 2 histories and Kafka offsets."""
