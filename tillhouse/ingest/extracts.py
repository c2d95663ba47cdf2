"""Ingest source tables and collections into append-only Bronze tables.

Run ids increase monotonically. The run id and the high-water mark are committed atomically with the rows,
so reruns are idempotent and a failed run does not advance the high-water mark.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros

from tillhouse.functions.times import EPOCH, timestamp_literal
from tillhouse.operators.joins import among, build_key_set
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

RUN_ID_KEY = "run"
HIGH_WATER_MARK_KEY = "high water"
# The table version of the latest full load. Rows missing from that load have been deleted from the source.
FULL_LOAD_KEY = "full load"


def ingest_table(df: DataFrame, bronze: Table, run_id: int, full: bool = True) -> None:
    """Append source rows unchanged, adding the run id and ingestion timestamp. ``full`` indicates a full load."""
    if not bronze.reached({RUN_ID_KEY: run_id}):
        bronze.append(
            _with_ingestion_metadata(df, run_id),
            {RUN_ID_KEY: run_id}
            | ({FULL_LOAD_KEY: bronze.head.version + 1} if full else {}),
        )


def get_high_water_mark(bronze: Table) -> datetime | None:
    """Return the latest change timestamp loaded by incremental runs, if any."""
    watermark_micros = bronze.head.marks.get(HIGH_WATER_MARK_KEY)
    return (
        None
        if watermark_micros is None
        else EPOCH + timedelta(microseconds=watermark_micros)
    )


def ingest_increment(
    df: DataFrame,
    bronze: Table,
    run_id: int,
    watermark_column: str,
    overlap: timedelta = timedelta(0),
    key_columns: Sequence[str] = (),
) -> None:
    """Append the source rows whose ``watermark_column`` is after the high-water mark, or all rows if there is none.

    This filter alone misses rows with null or backdated timestamps. ``overlap`` adds a lookback window to catch some
    backdated rows, at the cost of duplicates that Silver removes. With ``key_columns``, rows that the filter excludes
    are also loaded if their key is missing from Bronze.
    """
    watermark = get_high_water_mark(bronze)
    is_recent = (
        lit(False)
        if watermark is None
        else col(watermark_column) > timestamp_literal(watermark - overlap)
    )
    if key_columns and bronze.partitions:
        skipped_rows = df.filter(~is_recent.eqNullSafe(True))
        missing_keys = build_key_set(
            skipped_rows.join(bronze.read(), list(key_columns), "left_anti"),
            *key_columns,
        )
        df = df.filter(is_recent).unionByName(among(skipped_rows, missing_keys))
    elif watermark is not None:
        df = df.filter(is_recent)
    watermark_used = (
        lit(None).cast("timestamp")
        if watermark is None
        else timestamp_literal(watermark)
    )
    _append_and_update_high_water_mark(
        df.withColumn("mark_used", watermark_used), bronze, run_id, watermark_column
    )


def backfill_missing_rows(
    df: DataFrame,
    bronze: Table,
    run_id: int,
    watermark_column: str,
    key_columns: Sequence[str],
) -> None:
    """Append the source rows whose key is missing from Bronze, regardless of their timestamp."""
    if bronze.exists:
        df = df.join(bronze.read(), list(key_columns), "left_anti")
    _append_and_update_high_water_mark(df, bronze, run_id, watermark_column)


def _append_and_update_high_water_mark(
    df: DataFrame, bronze: Table, run_id: int, watermark_column: str
) -> None:
    if bronze.reached({RUN_ID_KEY: run_id}):
        return
    # The source can change between reads, so the high-water mark must come from exactly the rows being appended.
    df = materialize(df)
    batch_watermark = df.agg(F.max(unix_micros(watermark_column))).first()[0]
    watermarks = [
        watermark
        for watermark in (batch_watermark, bronze.head.marks.get(HIGH_WATER_MARK_KEY))
        if watermark is not None
    ]
    bronze.append(
        _with_ingestion_metadata(df, run_id),
        {RUN_ID_KEY: run_id}
        | ({HIGH_WATER_MARK_KEY: max(watermarks)} if watermarks else {}),
    )


def _with_ingestion_metadata(df: DataFrame, run_id: int) -> DataFrame:
    df = df.withColumn("run_id", lit(run_id))
    if "ingestion_timestamp" in df.columns:
        return df
    return df.withColumn("ingestion_timestamp", current_timestamp())
