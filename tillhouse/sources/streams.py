"""Streaming sources for Kafka topics and Parquet directories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import Source


def read_kafka_messages(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages from Kafka. ``options`` are passed to Spark's Kafka source, which must be on the classpath."""
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records.select(
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("broker_timestamp"),
    )


def parquet_stream_source(spark: SparkSession, root: str, **options: str) -> Source:
    """Return a source that streams each raw table's Parquet files from its subdirectory of ``root``."""
    return (
        lambda name: spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{root}/{name}")
    )
