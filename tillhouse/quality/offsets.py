"""Audit the ingested clickstream against its Kafka offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    when,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.times import exceeds_gap

LATENESS_THRESHOLD = timedelta(minutes=10)
# Offsets are aggregated in stages: bitmap words of 2^6 offsets, ranges of 2^18 and 2^34, then the whole partition.
WORD_BITS = 6
RANGE_BITS = (18, 34)


def is_late(threshold: timedelta = LATENESS_THRESHOLD) -> Column:
    """Return whether an event was ingested more than ``threshold`` after its event time; null if it has none."""
    return exceeds_gap("ingestion_timestamp", "event_timestamp", threshold)


def audit_offsets(
    bronze_events: DataFrame, threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count missing, duplicate and late messages per Kafka partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, and no task has to sort a whole Kafka partition.
    """
    offset = col("kafka_offset")
    word_index = shiftright("kafka_offset", WORD_BITS)
    bit_mask = expr(f"shiftleft(1L, int(pmod(kafka_offset, {2**WORD_BITS})))")
    offset_bitmap = bit_or(bit_mask)
    gaps = regexp_extract_all(F.bin(offset_bitmap), lit("0+(?=1)"), 0)
    offset_ranges = bronze_events.groupBy("kafka_partition", word_index).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        bit_count(offset_bitmap).alias("message_count"),
        (count("*") - bit_count(offset_bitmap)).alias("repeated_rows"),
        size(gaps).alias("gap_count"),
        coalesce_zero(length(array_max(gaps))).alias("largest_gap"),
        bit_count(bit_or(when(is_late(threshold), bit_mask).otherwise(0))).alias(
            "late_messages"
        ),
    )
    for bits in RANGE_BITS:
        bucketed_ranges = offset_ranges.withColumn(
            "range_no", shiftright("first_offset", bits)
        )
        offset_ranges = _merge_offset_ranges(
            bucketed_ranges, "kafka_partition", "range_no"
        )
    return _merge_offset_ranges(offset_ranges, "kafka_partition")


def _merge_offset_ranges(offset_ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's offset ranges into one, counting gaps both within and between the ranges."""
    gap = (
        col("first_offset")
        - lag("last_offset").over(Window.partitionBy(*keys).orderBy("first_offset"))
        - 1
    )
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    message_count = F.sum("message_count")
    return (
        offset_ranges.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("message_count"),
            F.sum("repeated_rows").alias("repeated_rows"),
            (last_offset - first_offset - message_count + 1).alias("missing_offsets"),
            (F.sum("gap_count") + count_if(col("gap") > 0)).alias("gap_count"),
            greatest(F.max("largest_gap"), F.max("gap")).alias("largest_gap"),
            F.sum("late_messages").alias("late_messages"),
        )
    )
