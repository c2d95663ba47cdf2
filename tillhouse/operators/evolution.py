"""Additive schema evolution: only new columns and numeric type widening are allowed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, NullType, StructField, StructType

from tillhouse.functions.rows import quoted

# Ordered from narrowest to widest. Parquet files written with a narrower type can be read as a wider one.
_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type is incompatible with the existing data."""


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, appending new columns and making all nullable. Names are case-insensitive, as in Spark."""
    fields: dict[str, StructField] = {}
    for field in (*existing, *incoming):
        existing_field = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing_field.name, _widen_type(existing_field, field.dataType)
        )
    return StructType(list(fields.values()))


def _widen_type(existing_field: StructField, new: DataType) -> DataType:
    old = existing_field.dataType
    if old.simpleString() == new.simpleString() or isinstance(new, NullType):
        return old
    if (
        isinstance(old, DecimalType)
        and isinstance(new, DecimalType)
        and old.scale == new.scale
    ):
        return old if old.precision >= new.precision else new
    for chain in _WIDENINGS:
        if old.simpleString() in chain and new.simpleString() in chain:
            return (
                old
                if chain.index(old.simpleString()) > chain.index(new.simpleString())
                else new
            )
    raise SchemaConflictError(
        f"column {existing_field.name} is {old.simpleString()} and cannot take {new.simpleString()}"
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    input_columns = {name.lower() for name in rows.columns}
    if rows.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return rows
    return rows.select(
        [
            (
                col(quoted(field.name))
                if field.name.lower() in input_columns
                else lit(None)
            )
            .cast(field.dataType.simpleString())
            .alias(field.name)
            for field in schema
        ]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return conform(spark.range(0).drop("id"), schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
