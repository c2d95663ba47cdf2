"""Export all data stored on a customer in response to a data subject access request."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse.functions.jsontext import TIMESTAMP_OPTIONS, row_to_json
from tillhouse.identity.graph import GRAPH_KEY, MASTER_ID_COLUMN
from tillhouse.operators.evolution import union_all
from tillhouse.operators.history import number_versions
from tillhouse.operators.joins import among
from tillhouse.operators.timeline import Timeline
from tillhouse.privacy.requests import ACCESS, get_request_subjects
from tillhouse.storage.lakehouse import Lakehouse

EXPORT_COLUMNS = {
    MASTER_ID_COLUMN: "string",
    "table_name": "string",
    "record_key": "string",
    "record_time": "timestamp",
    "record_json": "string",
}

# Reader and writer options that give a lossless round trip in each format.
FORMAT_OPTIONS = {
    "json": TIMESTAMP_OPTIONS,
    "csv": TIMESTAMP_OPTIONS
    | {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def build_subject_records(
    graph: DataFrame, versions: DataFrame, order_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Union identifiers, profile versions, order lines and events into the export schema, with each row as JSON."""

    def to_export_records(
        table_name: str, df: DataFrame, record_key: Column, time_column: str
    ) -> DataFrame:
        record_json = row_to_json(*df.drop("version_no").columns)
        return df.select(
            MASTER_ID_COLUMN,
            lit(table_name),
            record_key.cast("string"),
            time_column,
            record_json,
        ).toDF(*EXPORT_COLUMNS)

    numbered_versions = number_versions(
        versions, Timeline.of([MASTER_ID_COLUMN], versions)
    )
    return union_all(
        [
            to_export_records(
                "silver_identity_resolution",
                graph,
                concat_ws(":", *GRAPH_KEY),
                "last_seen_timestamp",
            ),
            to_export_records(
                "gold_dim_users", numbered_versions, col("version_no"), "effective_date"
            ),
            to_export_records(
                "silver_unified_orders",
                order_lines,
                concat_ws("/", "order_id", "item_id"),
                "order_timestamp",
            ),
            to_export_records(
                "gold_fact_events", events, col("event_id"), "event_timestamp"
            ),
        ]
    )


def export_subjects(
    lake: Lakehouse,
    requests: DataFrame,
    folder: str,
    file_format: str = "json",
    as_of: datetime | None = None,
) -> None:
    """Export the data for all access requests from the current tables, or from their snapshots at ``as_of``."""
    table_names = (
        "silver.identity_graph",
        "gold.dim_users",
        "silver.orders_unified",
        "gold.fact_events",
    )
    snapshots = [
        lake[name].read(None if as_of is None else lake[name].version_at(as_of))
        for name in table_names
    ]
    subjects = get_request_subjects(requests, snapshots[0], ACCESS)
    write_export(
        build_subject_records(*(among(df, subjects) for df in snapshots)),
        folder,
        file_format,
    )


def write_export(records: DataFrame, folder: str, file_format: str = "json") -> None:
    """Write the records to a new folder as ``json`` or ``csv``, partitioned by the subject's master ID."""
    writer = records.hint("rebalance", MASTER_ID_COLUMN).write.partitionBy(
        MASTER_ID_COLUMN
    )
    writer.save(folder, file_format, "errorifexists", **FORMAT_OPTIONS[file_format])


def read_export(
    spark: SparkSession,
    folder: str,
    file_format: str = "json",
    subject: str | None = None,
) -> DataFrame:
    """Read a whole export, or only the partition for ``subject``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in EXPORT_COLUMNS.items()
    )
    path = folder if subject is None else f"{folder}/{MASTER_ID_COLUMN}={subject}"
    return spark.read.load(
        path, file_format, schema, basePath=folder, **FORMAT_OPTIONS[file_format]
    ).select(*EXPORT_COLUMNS)
