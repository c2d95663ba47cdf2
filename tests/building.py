"""Helpers for building test input data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import schema_of


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        create_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]),
        schema,
    )


def raw(spark: SparkSession, table_name: str, *rows: Mapping[str, object]) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        create_arrow_table(schema_of(table_name), rows), schema_of(table_name)
    )


def create_arrow_table(
    schema: StructType, rows: Sequence[Mapping[str, object]]
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
