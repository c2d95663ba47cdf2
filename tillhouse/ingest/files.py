"""Ingest files from landing folders into Bronze. Each file is loaded once, and malformed data is quarantined."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.rows import quoted
from tillhouse.functions.times import zoned
from tillhouse.ingest.payloads import EVENT_COLUMNS, event_files
from tillhouse.operators.joins import among, apart_from, build_key_set, lookup
from tillhouse.operators.ranking import latest_by_key
from tillhouse.sources.landing import (
    arriving_files,
    arriving_lines,
    csv_records,
    empty_files,
)
from tillhouse.sources.schemas import FileFeed
from tillhouse.storage.merge import insert_new
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table
from tillhouse.streaming.runs import StreamRun

# Metadata columns added to every record loaded from a file into Bronze.
FILE_METADATA_COLUMNS = ("file_name", "place", "delivered_at", "ingestion_timestamp")


@dataclass(frozen=True)
class LandingZone:
    """A landing folder and the target tables for its valid and malformed records.

    ``manifest`` maps each ``file_name`` to its ``delivered_at``; unlisted files default to their load time.
    The ``admit`` transform is applied to valid records before they are written.
    """

    folder: str
    bronze: Table
    quarantine: Table
    manifest: DataFrame | None = None
    admit: Callable[[DataFrame], DataFrame] = lambda df: df

    def load_csv(
        self, schema_ddl: str, stream_config: StreamRun, allow_new_columns: bool = False
    ) -> StreamingQuery:
        """Append the valid records from incoming CSV files, using the types declared in ``schema_ddl``.

        With ``allow_new_columns``, undeclared header columns are added to Bronze as strings and are null in older rows.
        """
        schema = StructType.fromDDL(schema_ddl)
        _create_landing_table(self.bronze, schema_ddl)
        _create_landing_table(self.quarantine, "raw_line string, problem string")

        def process_batch(lines: DataFrame, watermarks: Watermarks) -> None:
            records = materialize(csv_records(lines, schema, allow_new_columns))
            column_names = records.schema["values"].dataType.names
            value_columns = (
                col("values")[name].alias(_bronze_column_name(name))
                for name in column_names
            )
            self._store(
                records.filter(col("problem").isNull()).select(
                    "file_name", "place", *value_columns
                ),
                watermarks,
            )
            self.quarantine.append(
                _with_ingestion_timestamp(
                    records.filter(col("problem").isNotNull()).drop("place", "values")
                ),
                watermarks,
            )

        return stream_config.each_batch(
            arriving_lines(self.bronze.spark, self.folder), process_batch
        )

    def load_events(self, stream_config: StreamRun) -> StreamingQuery:
        """Append the events from incoming JSON array files. Malformed and zero-byte files are quarantined in full."""
        spark = self.bronze.spark
        _create_landing_table(self.bronze, EVENT_COLUMNS)
        _create_landing_table(self.quarantine, "problem string")

        def process_batch(files: DataFrame, watermarks: Watermarks) -> None:
            records = materialize(event_files(files))
            is_malformed = col("event").isNull()
            self._store(
                records.filter(~is_malformed).select("file_name", "place", "event.*"),
                watermarks,
            )
            last_commit = self.quarantine.head
            zero_byte_files = empty_files(
                spark,
                self.folder,
                zoned(last_commit.committed_at) if last_commit.marks else None,
            )
            invalid_files = (
                records.filter(is_malformed).select("file_name").union(zero_byte_files)
            )
            quarantine_rows = invalid_files.withColumn(
                "problem", lit("not_an_array_of_objects")
            )
            insert_new(
                self.quarantine,
                _with_ingestion_timestamp(quarantine_rows),
                ["file_name"],
                watermarks,
            )

        return stream_config.each_batch(
            arriving_files(spark, self.folder), process_batch
        )

    def _store(self, records: DataFrame, watermarks: Watermarks) -> None:
        delivered_at = current_timestamp()
        if self.manifest is not None:
            records = lookup(
                records, self.manifest.select("file_name", "delivered_at"), "file_name"
            )
            delivered_at = coalesce("delivered_at", delivered_at)
        self.bronze.append(
            _with_ingestion_timestamp(
                self.admit(records.withColumn("delivered_at", delivered_at))
            ),
            watermarks,
        )


def as_source_rows(
    records: DataFrame, feed: FileFeed, existing_rows: DataFrame
) -> DataFrame:
    """Convert landed records into new rows for the feed's raw table.

    If the feed has an id column, drop records with a null id and deduplicate by id and arrival time.
    ``existing_rows`` take precedence, followed by the last record in the file whose name sorts last.
    """
    df = records.drop(feed.arrival).withColumnRenamed("delivered_at", feed.arrival)
    if feed.id_column:
        key_columns = [feed.id_column, feed.arrival]
        df = latest_by_key(
            df.dropna(subset=[feed.id_column]), key_columns, ["file_name", "place"]
        )
        df = apart_from(
            df,
            among(
                existing_rows.select(key_columns), build_key_set(df, *key_columns)
            ).distinct(),
        )
    # Undeclared file columns are loaded as strings, so cast them to match the table's schema.
    target_types = {
        field.name: field.dataType
        for field in existing_rows.schema
        if field.name in df.columns
    }
    df = df.withColumns(
        {
            name: df[quoted(name)].try_cast(data_type)
            for name, data_type in target_types.items()
        }
    )
    return df.drop("place")


def _create_landing_table(table: Table, schema_ddl: str) -> None:
    table.create(
        StructType.fromDDL(
            f"file_name string, {schema_ddl}, ingestion_timestamp timestamp"
        )
    )


def _bronze_column_name(header: str) -> str:
    return f"source_{header}" if header.lower() in FILE_METADATA_COLUMNS else header


def _with_ingestion_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("ingestion_timestamp", current_timestamp())
