"""The erasure register, which keeps erased customers anonymised when sources redeliver their rows.

It stores their master, account, order and document IDs, and hashes of their emails and phone numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse.cleanse.customers import cleanse_buyer_records
from tillhouse.functions.text import clean_email, clean_phone
from tillhouse.identity.graph import (
    GRAPH_KEY,
    MASTER_ID_COLUMN,
    assign_master_ids,
    generate_master_id,
)
from tillhouse.identity.upkeep import is_trusted
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import among, apart_from, lookup
from tillhouse.privacy.personal import (
    BRONZE_TABLES,
    ADDITIONAL_TABLES,
    PersonalDataSpec,
)
from tillhouse.privacy.requests import get_subject_subgraph
from tillhouse.sources.schemas import ERASED_MASTER
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.merge import insert_new

ERASED_IDS_TABLE = "audit.erased_ids"


def register_erased_ids(
    lake: Lakehouse, master_ids: DataFrame, graph: DataFrame
) -> None:
    """Add all of these customers' IDs to the erasure register.

    A Bronze order is included if any version of it references one of their accounts.
    """

    def build_entries(id_type: str, df: DataFrame, id_expr: Column) -> DataFrame:
        return df.select(
            lit(id_type).alias("kind"),
            id_expr.cast("string").alias("id"),
            MASTER_ID_COLUMN,
        )

    subgraph = get_subject_subgraph(graph, master_ids)
    identifier_type = col("identifier_type")
    entries = [
        build_entries("master", master_ids, col(MASTER_ID_COLUMN)),
        build_entries(
            "account",
            subgraph.filter(identifier_type == "user_id"),
            col("identifier_value"),
        ),
        build_entries(
            "contact",
            subgraph.filter(identifier_type.isin("email", "phone")),
            generate_master_id(*GRAPH_KEY),
        ),
    ]
    if (orders := lake["bronze.order_extracts"]).exists:
        subject_orders = assign_master_ids(
            orders.read().select("order_id", "user_id"), subgraph, "inner"
        )
        entries.append(build_entries("order", subject_orders, col("order_id")))
    if (documents := lake["bronze.marketplace_orders"]).exists:
        match_by_document = is_trusted(lake["silver.identity_graph"])
        subject_documents = assign_master_ids(
            cleanse_buyer_records(documents.read()),
            subgraph,
            "inner",
            match_by_document,
        )
        entries.append(build_entries("document", subject_documents, col("record_id")))
    insert_new(
        lake[ERASED_IDS_TABLE],
        union_all(entries)
        .groupBy("kind", "id")
        .agg(F.min(MASTER_ID_COLUMN).alias(MASTER_ID_COLUMN)),
        ["kind", "id"],
    )


def erased_ids(lake: Lakehouse, id_type: str) -> DataFrame:
    """Return each registered ``id`` of the given type, with the master ID it was erased under."""
    return (
        lake[ERASED_IDS_TABLE]
        .read()
        .filter(col("kind") == id_type)
        .select("id", MASTER_ID_COLUMN)
    )


def admitted(lake: Lakehouse, table: str, rows: DataFrame) -> DataFrame:
    """Redact erased customers' rows in an incoming Bronze batch or stream, and tag them with their master ID."""
    spec = _get_personal_data_spec(table)
    if spec is None or not lake[ERASED_IDS_TABLE].exists:
        return rows
    fallback_keys = {
        "order": [("account", col("user_id"))],
        "document": [
            ("contact", generate_master_id(lit("email"), clean_email("user_email"))),
            ("contact", generate_master_id(lit("phone"), clean_phone("buyer_phone"))),
        ],
    }
    erased_master_id = col(ERASED_MASTER)
    tagged_df = rows.withColumn(ERASED_MASTER, lit(None).cast("string"))
    for id_type, join_key in [
        (spec.owner, expr(spec.column)),
        *fallback_keys.get(spec.owner, []),
    ]:
        registered_ids = erased_ids(lake, id_type).toDF("_id_listed", "_master_listed")
        tagged_df = tagged_df.join(
            registered_ids, join_key.cast("string") == col("_id_listed"), "left"
        )
        tagged_df = tagged_df.withColumn(
            ERASED_MASTER, coalesce(erased_master_id, "_master_listed")
        ).drop(*registered_ids.columns)
    return _replace_where_redacted(tagged_df, spec.replacements())


def nullify_redacted(table: str, rows: DataFrame) -> DataFrame:
    """Set Bronze values that were redacted at ingestion to null, so the placeholder is not mistaken for a name."""
    if ERASED_MASTER not in rows.columns:
        return rows
    return _replace_where_redacted(
        rows, dict.fromkeys(_get_personal_data_spec(table).redacted, lit(None))
    )


def filter_unredacted(rows: DataFrame) -> DataFrame:
    """Return the Bronze rows that were not redacted at ingestion."""
    return (
        rows.filter(col(ERASED_MASTER).isNull())
        if ERASED_MASTER in rows.columns
        else rows
    )


def with_erased_masters(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Fill in the master ID of orders from redacted Bronze ``documents``, which no longer match by email or phone."""
    if ERASED_MASTER not in documents.columns:
        return orders
    master_id_lookup = (
        documents.dropna(subset=[ERASED_MASTER])
        .groupBy("doc_id")
        .agg(F.min(ERASED_MASTER).alias(ERASED_MASTER))
    )
    return (
        lookup(orders, master_id_lookup, "doc_id")
        .withColumn(MASTER_ID_COLUMN, coalesce(MASTER_ID_COLUMN, ERASED_MASTER))
        .select(orders.columns)
    )


def drop_erased(lake: Lakehouse, rows: DataFrame) -> DataFrame:
    """Drop the rows whose master ID is in the erasure register."""
    return (
        apart_from(rows, erased_ids(lake, "master").select(MASTER_ID_COLUMN))
        if lake[ERASED_IDS_TABLE].exists
        else rows
    )


def read_erased_graph(lake: Lakehouse) -> DataFrame | None:
    """Return erased customers' remaining rows in the stored identity graph, or None if there is no erasure register."""
    if not lake[ERASED_IDS_TABLE].exists:
        return None
    return among(
        lake["silver.identity_graph"].read(),
        erased_ids(lake, "master").select(MASTER_ID_COLUMN),
    )


def _get_personal_data_spec(table: str) -> PersonalDataSpec | None:
    return next(
        (spec for spec in BRONZE_TABLES + ADDITIONAL_TABLES if spec.table == table),
        None,
    )


def _replace_where_redacted(
    rows: DataFrame, replacements: dict[str, Column]
) -> DataFrame:
    is_redacted = col(ERASED_MASTER).isNotNull()
    return rows.withColumns(
        {
            name: when(is_redacted, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )
