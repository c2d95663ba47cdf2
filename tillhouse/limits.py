"""Size thresholds at which operators switch execution plans. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A size threshold that can be overridden per session through the Spark config key ``name``."""

    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Maximum size of a key set to broadcast when filtering a table. Larger sets use a shuffle join.
BROADCAST_BYTES = Limit("spark.tillhouse.broadcastBytes", 32 * 2**20)
# Maximum number of a partition's edges that a task holds in memory and joins at a time.
MAX_EDGES_IN_MEMORY = Limit("spark.tillhouse.edgesInMemory", 500_000)
# A key with more rows than this is treated as skewed and is not sorted in a single task.
HOT_KEY_ROWS = Limit("spark.tillhouse.hotKeyRows", 100_000)
# A similarity join block is split further if it would yield more candidate pairs per row than this.
MAX_PAIRS_PER_ROW = Limit("spark.tillhouse.pairsPerRow", 512)
# Rows on each side of a tile, for blocks where further splitting cannot reduce the pair count.
TILE_ROWS = Limit("spark.tillhouse.tileRows", 1_000)
# Revisions are compacted into the table's partitions after this many merges (one day of hourly runs).
MERGES_PER_COMPACTION = Limit("spark.tillhouse.mergesPerFold", 24)
