"""Small-file compaction, with Z-order clustering for data skipping."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillhouse.operators.zorder import with_z_value
from tillhouse.storage.layout import labelled
from tillhouse.storage.table import Table

TARGET_FILE_BYTES = 512 * 2**20


def get_table_size_bytes(
    table: Table, partitions: Collection[str] | None = None
) -> int:
    """Return the total size of the table's current files, optionally limited to the given partitions."""
    folders = table.head.folders.items()
    return sum(
        table.folder.size(name)
        for name, partition in folders
        if partitions is None or partition in partitions
    )


def compact(
    table: Table,
    cluster_by: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions: Collection[str] | None = None,
    bloom_filters: Sequence[str] = (),
) -> None:
    """Rewrite partitions (all by default) into similarly sized files, Z-ordered by ``cluster_by``.

    Rows are range-partitioned by Z-value, with ties broken by a hash of the source file path and row index, so
    skewed values and duplicate rows do not produce oversized files. Columns in ``bloom_filters`` get Parquet bloom
    filters for point lookups that do not benefit from the clustering. The files are replaced in a single commit.
    """
    partitions = (
        table.partitions if partitions is None else table.partitions & set(partitions)
    )
    if not partitions:
        return
    num_files = max(
        1, math.ceil(get_table_size_bytes(table, partitions) / target_file_bytes)
    )
    sort_columns = [
        *(field.name for field in table.layout),
        "_z",
        *cluster_by,
        "_place",
    ]

    def cluster_rows(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn(
            "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        return (
            with_z_value(
                labelled(hashed_df, table.layout), cluster_by, "_z", col("_place")
            )
            .repartitionByRange(num_files, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .drop("_z", "_place")
        )

    table.rewrite(
        partitions,
        cluster_rows,
        **{
            f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_filters
        },
    )
