"""Batch sources. A source is any callable that takes a table name and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, to_json
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.evolution import conform
from tillhouse.sources.schemas import SCHEMAS, schema_of

Source = Callable[[str], DataFrame]

JDBC_FETCH_SIZE = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def parquet_source(spark: SparkSession, data_dir: str) -> Source:
    """Return a source that reads Parquet exports with an inferred schema, so new columns propagate to Bronze."""
    return lambda name: spark.read.parquet(table_path(data_dir, name))


def jdbc_source(
    spark: SparkSession,
    options: Mapping[str, str],
    partition_columns: Mapping[str, str] | None = None,
    connections: int = 16,
) -> Source:
    """Return a source that reads relational database tables. ``options`` are passed to Spark's JDBC reader.

    A table with a numeric, date or timestamp column in ``partition_columns`` is read in parallel, with one range
    of that column per connection. Filters, such as a high-water mark, are pushed down to the database.
    """

    def load(**extra_options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**({"fetchsize": JDBC_FETCH_SIZE} | dict(options) | extra_options))
            .load()
        )

    def read(name: str) -> DataFrame:
        column = (partition_columns or {}).get(name)
        if column is not None:
            lower_bound, upper_bound = load(
                query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": connections,
                }
                return load(dbtable=name, partitionColumn=column, **partition_options)
        return load(dbtable=name)

    return read


def mongodb_source(spark: SparkSession, options: Mapping[str, str]) -> Source:
    """Return a source that reads MongoDB collections. The MongoDB connector must be on the classpath."""
    return (
        lambda name: spark.read.format("mongodb")
        .options(**options, collection=name)
        .load()
    )


def export_source(
    spark: SparkSession, export_dir: str, file_format: str = "json", **options: str
) -> Source:
    """Return a source that reads JSON Lines, CSV, ORC or Avro exports, one subdirectory per table or collection.

    Columns are resolved by name and none are dropped. Exports are machine-generated, so the job fails fast on
    values that do not match their declared type and on CSV files of the same table with mismatched headers.
    """
    reader_options = {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
    } | options

    def read(name: str) -> DataFrame:
        inferred_df = spark.read.load(
            f"{export_dir}/{name}", file_format, **reader_options
        )
        if file_format not in ("json", "csv") or name not in SCHEMAS:
            return inferred_df
        declared_types = {field.name: field.dataType for field in schema_of(name)} | {
            "_id": StringType()
        }
        fields = [
            StructField(
                field.name, declared_types.get(field.name.lower(), field.dataType)
            )
            for field in inferred_df.schema
        ]
        return spark.read.load(
            f"{export_dir}/{name}", file_format, StructType(fields), **reader_options
        )

    return read


def as_extract_source(
    source: Source, source_names: Mapping[str, str], incremental: Collection[str] = ()
) -> Source:
    """Conform an operational source to the raw table schemas. ``source_names`` maps raw table names to source names.

    Missing arrival timestamps default to the current time, and ``full_extract`` defaults to true unless the table is
    in ``incremental``. Other missing declared columns are null, nested declared columns are serialized to JSON, and
    extra columns are preserved.
    """
    return lambda name: _conform_extract(
        source(source_names.get(name, name)), schema_of(name), name not in incremental
    )


def _conform_extract(
    df: DataFrame, schema: StructType, is_full_extract: bool
) -> DataFrame:
    source_types = {column.lower(): data_type for column, data_type in df.dtypes}
    defaults = dict.fromkeys(
        ("extracted_at", "inserted_at", "received_at"), current_timestamp()
    )
    defaults["full_extract"] = lit(is_full_extract)
    if "_id" in source_types:
        defaults["doc_id"] = col("_id").cast("string")
    filled_columns = {
        column: (
            coalesce(col(column).cast(schema[column].dataType), default)
            if column in source_types
            else default
        )
        for column, default in defaults.items()
        if column in schema.names
    }
    nested_columns = [
        column
        for column in schema.names
        if source_types.get(column, "").startswith(("array", "map", "struct"))
    ]
    extra_fields = [
        field for field in df.schema if field.name.lower() not in schema.names
    ]
    normalized_df = df.withColumns(
        filled_columns | {column: to_json(column) for column in nested_columns}
    )
    return conform(normalized_df, StructType([*schema, *extra_fields]))
