"""Privacy request queries on a folder of raw tables. Raw tables are read-only; erasure applies to stored copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.types import StructType

from tillhouse.cleanse.customers import PROFILE_ATTRIBUTES
from tillhouse.cleanse.events import deduplicate_events, standardize_events
from tillhouse.cleanse.orders import LINE_COLUMNS, LINE_KEY, build_order_lines
from tillhouse.functions.rows import any_of
from tillhouse.functions.times import timestamp_literal
from tillhouse.identity.graph import GRAPH_KEY, MASTER_ID_COLUMN, assign_master_ids
from tillhouse.operators.evolution import conform, union_all
from tillhouse.operators.history import number_versions, state_at
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.dates import DEFAULT_AS_OF_DATE
from tillhouse.plans.jobs import BRONZE_SOURCES, run_jobs
from tillhouse.plans.run import Run
from tillhouse.plans.views import Views
from tillhouse.privacy import erasure
from tillhouse.privacy.export import read_export, build_subject_records, write_export
from tillhouse.privacy.personal import (
    BRONZE_TABLES,
    BUYER_CONTACT_COLUMNS,
    CONTACT_COLUMNS,
    CUSTOMER_DIMENSION,
    PersonalDataSpec,
)
from tillhouse.privacy.register import erased_ids, register_erased_ids
from tillhouse.privacy.requests import (
    ACCESS,
    ERASURE,
    get_subject_subgraph,
    get_request_subjects,
)
from tillhouse.sources.tables import parquet_source
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.layout import months
from tillhouse.storage.scratch import intermediates
from tillhouse.warehouse.dimensions import build_customer_history, load_users
from tillhouse.warehouse.facts import EVENT_FACT_COLUMNS

ERASURE_REPORT_SCHEMA = """
    table_name string, record_key string, erased boolean, master_user_id string, name string, email string,
    phone_number string, address string, ip string, total_amount decimal(18,2), has_payload boolean"""


def privacy_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after anonymising every version of the customers who requested erasure."""
    lake = Lakehouse.scratch(spark)
    views = Views(spark, data_dir)
    dim_users = lake["gold.dim_users"]
    requests = views.raw("privacy_requests")
    with intermediates():
        load_users(dim_users, views.customer_sightings)
        register_erased_ids(
            lake, get_request_subjects(requests, views.graph, ERASURE), views.graph
        )
        erasure.erase_tables(lake, [CUSTOMER_DIMENSION])
        erasure.log_erasures(
            lake["audit.erasures"], requests, views.graph, dim_users.read()
        )
    flagged_df = erasure.flag_erased(
        dim_users.read(), MASTER_ID_COLUMN, erased_ids(lake, "master")
    )
    return flagged_df.select(
        "user_key",
        MASTER_ID_COLUMN,
        *PROFILE_ATTRIBUTES,
        "is_current",
        "effective_date",
        "end_date",
        "erased",
    )


def privacy_erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of erasure requests, with counts of the versions and accounts each affects."""
    audit_table = Lakehouse.scratch(spark)["audit.erasures"]
    views = Views(spark, data_dir)
    requests = views.raw("privacy_requests")
    graph = get_subject_subgraph(
        views.graph, get_request_subjects(requests, views.graph, ERASURE)
    )
    erasure.log_erasures(
        audit_table,
        requests,
        graph,
        build_customer_history(assign_master_ids(views.sightings, graph, "inner")),
    )
    return audit_table.read()


def privacy_erasure_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure to the Bronze tables and return the PII columns of every row."""
    views = Views(spark, data_dir)
    lake = Lakehouse.scratch(spark, {"bronze.events": (months("ingestion_timestamp"),)})
    for spec in BRONZE_TABLES:
        lake[spec.table].overwrite(views.raw(BRONZE_SOURCES[spec.table]))
    with intermediates():
        lake["silver.identity_graph"].overwrite(views.graph)
        register_erased_ids(
            lake,
            get_request_subjects(views.raw("privacy_requests"), views.graph, ERASURE),
            views.graph,
        )
    erasure.erase_tables(lake, BRONZE_TABLES)
    return union_all(_select_personal_columns(lake, spec) for spec in BRONZE_TABLES)


def privacy_erasure_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure, re-ingest the user extracts, and return the Silver, Gold and quarantined order rows."""
    lake = Lakehouse.scratch(spark)
    source = parquet_source(spark, data_dir)
    jobs = ["silver.users_cleansed", "gold.dim_date", "gold.user_risk_scores"]
    run_jobs(lake, Run(1, source), jobs)
    erasure.erase_all_layers(lake, source("privacy_requests"))
    run_jobs(lake, Run(2, source, tables=["user_extracts"]), jobs)

    def to_report_records(
        table_name: str, df: DataFrame, record_key: Column, **id_columns: str
    ) -> DataFrame:
        """Conform ``df`` to the report schema. ``id_columns`` maps each ID type to its column or SQL expression."""
        for id_type, column in id_columns.items():
            df = erasure.flag_erased(
                df, column, erased_ids(lake, id_type)
            ).withColumnRenamed("erased", f"_by_{id_type}")
        payload_checks = (
            col(column).isNotNull()
            for column in ("raw_payload", "metadata")
            if column in df.columns
        )
        return df.withColumns(
            {
                "table_name": lit(table_name),
                "record_key": record_key.cast("string"),
                "erased": any_of(col(f"_by_{id_type}") for id_type in id_columns),
                "has_payload": any_of(payload_checks),
            }
        ).transform(conform, StructType.fromDDL(ERASURE_REPORT_SCHEMA))

    table_names = ("identity_graph", "users_cleansed", "orders_unified")
    graph, profiles, order_lines = (
        lake[f"silver.{name}"].read() for name in table_names
    )
    versions = lake["gold.dim_users"].read()
    events = lake["gold.fact_events"].read()
    versions = number_versions(versions, Timeline.of([MASTER_ID_COLUMN], versions))
    quarantine_key = concat(
        when(col("problem") == "time_missing", "").otherwise("doc:"), "record_id"
    )
    quarantine_id_columns = {
        "order": "if(doc_id IS NULL, record_id, NULL)",
        "document": "doc_id",
    }
    return union_all(
        [
            to_report_records(
                "silver_identity_resolution",
                graph,
                concat_ws(":", *GRAPH_KEY),
                master=MASTER_ID_COLUMN,
            ),
            to_report_records(
                "silver_users_cleansed",
                profiles,
                col(MASTER_ID_COLUMN),
                master=MASTER_ID_COLUMN,
            ),
            to_report_records(
                "silver_unified_orders",
                order_lines,
                concat_ws("/", *LINE_KEY),
                master=MASTER_ID_COLUMN,
                order="order_id",
            ),
            to_report_records(
                "gold_dim_users", versions, col("version_no"), master=MASTER_ID_COLUMN
            ),
            to_report_records(
                "gold_fact_events", events, col("event_id"), account="user_id"
            ),
            to_report_records(
                "order_quarantine",
                lake["quarantine.orders"].read(),
                quarantine_key,
                **quarantine_id_columns,
            ),
        ]
    )


def _select_personal_columns(lake: Lakehouse, spec: PersonalDataSpec) -> DataFrame:
    """Select a table's PII columns under their canonical names, filling missing columns with null."""
    df = lake[spec.table].read()
    canonical_names = dict(zip(BUYER_CONTACT_COLUMNS, CONTACT_COLUMNS))
    pii_columns = {
        canonical_names.get(name, name): col(name)
        for name in spec.redacted + spec.nulled
    }
    return erasure.flag_erased(df, spec.column, erased_ids(lake, spec.owner)).select(
        lit(BRONZE_SOURCES[spec.table]).alias("table_name"),
        col(df.columns[0]).cast("string").alias("record_id"),
        "erased",
        *(
            pii_columns.get(name, lit(None).cast("string")).alias(name)
            for name in (*CONTACT_COLUMNS, "metadata")
        ),
    )


def privacy_subject_export(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "json",
    folder: str | None = None,
) -> DataFrame:
    """Export all data on the customers who requested access, partitioned by subject, and read the export back."""
    lake = Lakehouse.scratch(spark)
    views = Views(spark, data_dir)
    folder = folder or lake.folder.locate("export")
    dim_users = lake["gold.dim_users"]
    subjects = get_request_subjects(views.raw("privacy_requests"), views.graph, ACCESS)

    # Filter to the subjects' rows before the expensive transformations.
    graph = get_subject_subgraph(views.graph, subjects)
    load_users(dim_users, assign_master_ids(views.sightings, graph, "inner"))
    orders = assign_master_ids(views.conformed_orders, graph, "inner")
    order_lines = build_order_lines(
        orders, views.raw("order_items"), views.products
    ).select(*LINE_COLUMNS)
    deduplicated_events = assign_master_ids(
        deduplicate_events(views.raw("bronze_events")), graph, "inner"
    )
    events = standardize_events(deduplicated_events).select(*EVENT_FACT_COLUMNS)
    write_export(
        build_subject_records(graph, dim_users.read(), order_lines, events),
        folder,
        file_format,
    )
    return read_export(spark, folder, file_format)


def users_as_of(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each customer's profile as of the given time, with the number of changes since then."""
    return state_at(
        Views(spark, data_dir).versions,
        [MASTER_ID_COLUMN],
        PROFILE_ATTRIBUTES,
        timestamp_literal(as_of),
    )
