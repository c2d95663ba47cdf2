"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972), using only the DataFrame API.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the ``name``
column). Adjacent ids are then paired and assigned ids in the same way, halving each document until one id remains.
Two documents end with the same id at the same level if and only if their bytes are equal. Hashes are used only for
partitioning, never to test equality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftright,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.documents import apply_dedup_decisions, select_keyed_texts
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

BLOCK_BYTES = 2048


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (for
    auditing), ``key`` and ``n_rows``. Rows with the same id and text count as one document of ``n_rows`` rows; rows
    that share only the id are separate documents. Null ids sort first. Null and empty texts form one group, and long
    texts are compared in full. Other columns are ignored, and empty input produces empty output.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = select_keyed_texts(docs).select(
        "key", col("text").cast("binary").alias("bytes")
    )
    texts = texts.withColumn(
        "last", expr(f"int(greatest(octet_length(bytes) - 1, 0) div {block_bytes})")
    )
    doc_stats = texts.groupBy("key", "last", sha2("bytes", 256).alias("text_sha256"))
    doc_stats = materialize(doc_stats.agg(count("*").alias("n_rows")))
    n_blocks, max_block_index = doc_stats.agg(
        F.sum((col("last") + 1) * col("n_rows")), F.max("last")
    ).first()

    block_ids = _assign_block_ids(_split_into_blocks(texts, block_bytes), n_blocks or 0)
    content_ids = _get_content_ids(
        block_ids, levels=(max_block_index or 0).bit_length()
    )
    members = materialize(doc_stats.join(content_ids, "key"))
    content_key = ["level", "name"]
    groups = members.groupBy(content_key).agg(
        F.max("key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, content_key, "inner").select(
        "key.doc_id",
        "keep_id",
        "group_size",
        col("key.doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
        "key",
        "n_rows",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row, with all its columns, for each document that ``find_exact_duplicates`` keeps."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, block_bytes))


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one block ``value`` per ``position`` up to ``last``. Empty text yields one empty block."""
    positions = texts.withColumn("position", explode(sequence(lit(0), "last")))
    block = substring("bytes", col("position") * block_bytes + 1, block_bytes)
    return positions.select("key", "position", "last", block.alias("value"))


def _assign_block_ids(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Assign the same id to equal blocks, shuffling their bytes only once.

    To avoid skew, hot blocks that would fill over half a partition on their own are deduplicated before the shuffle.
    There can be at most two such blocks per partition, which bounds the broadcast size.
    """
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_blocks = blocks.withColumn("route", xxhash64("value"))
    hot_keys = (
        hashed_blocks.groupBy("route")
        .count()
        .filter(col("count") > max(1, n_blocks / (2 * n_partitions)))
    )
    hot_keys = broadcast(materialize(hot_keys.select("route")))

    sorted_blocks = (
        hashed_blocks.join(hot_keys, "route", "left_anti")
        .repartition("value")
        .sortWithinPartitions("value")
    )
    ranked_blocks = sorted_blocks.withColumn("rank", monotonically_increasing_id())
    regular_blocks = ranked_blocks.withColumn(
        "name", F.min("rank").over(Window.partitionBy("value"))
    )
    hot_blocks = _assign_distinct_value_ids(
        hashed_blocks.join(hot_keys, "route", "left_semi"), "value"
    ).withColumn("name", -1 - col("name"))
    columns = ["key", "position", "last", "name"]
    return regular_blocks.select(columns).union(hot_blocks.select(columns))


def _get_content_ids(block_ids: DataFrame, levels: int) -> DataFrame:
    """Reduce each document's block ids pairwise to a single ``name``, and return it with the ``level`` reached."""
    ids_by_level = [materialize(block_ids)]
    for _ in range(levels):
        ids_by_level.append(
            materialize(_assign_pair_ids(ids_by_level[-1].filter("last > 0")))
        )
    root_ids = (
        df.filter("last = 0").withColumn("level", lit(level))
        for level, df in enumerate(ids_by_level)
    )
    return (
        reduce(DataFrame.unionByName, root_ids)
        .select("key", "level", "name")
        .distinct()
    )


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    def get_child_id(parity: int) -> Column:
        return F.max(when(col("position") % 2 == parity, col("name")))

    parent_positions = [
        shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    pairs = block_ids.groupBy("key", *parent_positions).agg(
        get_child_id(0).alias("left"),
        coalesce(get_child_id(1), lit(0)).alias("right"),
        get_child_id(1).isNull().alias("single"),
    )
    return _assign_distinct_value_ids(pairs, "left", "right", "single")


def _assign_distinct_value_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Replace ``columns`` with a ``name`` column holding a unique id for each distinct combination of their values."""
    distinct_values = df.select(*columns).distinct().sortWithinPartitions(*columns)
    return lookup(
        df,
        distinct_values.withColumn("name", monotonically_increasing_id()),
        columns,
        "inner",
    ).drop(*columns)
