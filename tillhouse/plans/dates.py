"""Default dates (UTC) for point-in-time queries and incremental load replays."""

# Rows that arrived before this date are treated as already loaded; the rest form the batch to merge.
BATCH_START = "2025-02-01"
# Each run reads the rows that arrived before its cutoff; the final run reads all rows.
RUN_CUTOFFS = ("2025-01-01", BATCH_START, None)
# As-of date for point-in-time customer and inventory queries.
DEFAULT_AS_OF_DATE = "2025-01-15"
