"""Profile identifier reliability and use it in identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from tillhouse.cleanse.customers import MARKETPLACE
from tillhouse.functions.numbers import coalesce_zero, safe_divide
from tillhouse.functions.times import utc_month
from tillhouse.identity.graph import (
    GRAPH_KEY,
    IDENTIFIER_COLUMNS,
    MASTER_ID_COLUMN,
    generate_master_id,
    stitch_identities,
)
from tillhouse.operators.joins import among, build_key_set, lookup
from tillhouse.storage.scratch import materialize

# An identifier shared by more accounts than this is assumed to be a placeholder or to belong to an agent.
SHARING_LIMIT = 5
SHAREABLE_IDENTIFIER_COLUMNS = {
    id_type: column
    for id_type, column in IDENTIFIER_COLUMNS.items()
    if id_type != "user_id"
}


def explode_identifiers(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per record and non-null loyalty id, email or phone number, retaining ``extra_columns``."""
    identifier_map = create_map(
        *(
            expr
            for id_type, column in SHAREABLE_IDENTIFIER_COLUMNS.items()
            for expr in (lit(id_type), col(column))
        )
    )
    identifiers = records.select(
        "record_type",
        "user_id",
        "received_at",
        *extra_columns,
        explode(identifier_map).alias(*GRAPH_KEY),
    )
    return identifiers.filter(col("identifier_value").isNotNull())


def profile_identifiers(
    records: DataFrame, sharing_limit: int = SHARING_LIMIT
) -> DataFrame:
    """Compute each identifier's trust rank (1 is highest) and usage statistics, and flag overshared identifiers."""
    per_account = (
        explode_identifiers(records)
        .groupBy(*GRAPH_KEY, "user_id")
        .agg(
            count_if(col("record_type") == MARKETPLACE).alias("documents"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    id_type = col("identifier_type")
    account_count = count("user_id")
    trust_rank = (
        when(id_type == "loyalty_id", 1)
        .when(account_count == 0, 4)
        .when(id_type == "email", 2)
        .otherwise(3)
    )
    return per_account.groupBy(*GRAPH_KEY).agg(
        trust_rank.alias("trust_rank"),
        account_count.alias("account_count"),
        F.sum("documents").alias("marketplace_records"),
        F.min("first").alias("first_seen_timestamp"),
        F.max("last").alias("last_seen_timestamp"),
        (account_count > sharing_limit).alias("overshared"),
    )


def nullify_identifiers(records: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Replace the identifiers listed in ``excluded_ids`` with null."""
    excluded_ids = build_key_set(excluded_ids, *GRAPH_KEY)
    for id_type, column in SHAREABLE_IDENTIFIER_COLUMNS.items():
        exclusion_flags = _select_identifiers_of_type(excluded_ids, id_type).select(
            column, lit(True).alias("_ignored")
        )
        cleaned_value = when(col("_ignored").isNull(), col(column))
        records = (
            lookup(records, exclusion_flags, column)
            .withColumn(column, cleaned_value)
            .drop("_ignored")
        )
    return records


def stitch_excluding_identifiers(
    records: DataFrame, excluded_ids: DataFrame
) -> DataFrame:
    """Resolve each account's master id without using ``excluded_ids`` for matching or master id generation."""
    cleaned_records = nullify_identifiers(records, excluded_ids)
    accounts = materialize(
        _select_identifiers_of_type(
            stitch_identities(cleaned_records), "user_id"
        ).select(col("user_id").cast("bigint"), MASTER_ID_COLUMN)
    )
    account_counts = accounts.groupBy(MASTER_ID_COLUMN).agg(
        count("*").alias("account_count")
    )
    excluded_occurrences = among(
        explode_identifiers(records), excluded_ids.select(*GRAPH_KEY)
    )
    excluded_counts = excluded_occurrences.groupBy("user_id").agg(
        count_distinct(*GRAPH_KEY).alias("ignored")
    )
    return (
        lookup(accounts, account_counts, MASTER_ID_COLUMN)
        .join(excluded_counts, "user_id", "left")
        .select(
            "user_id",
            MASTER_ID_COLUMN,
            "account_count",
            coalesce_zero("ignored").alias("ignored_identifiers"),
        )
    )


def resolve_buyers(buyers: DataFrame, graph: DataFrame) -> DataFrame:
    """Resolve each buyer record independently against the graph by email, then phone, or else as a new customer."""
    for id_type in ("email", "phone"):
        column = IDENTIFIER_COLUMNS[id_type]
        buyers = lookup(
            buyers,
            _select_identifiers_of_type(graph, id_type).select(
                column, col(MASTER_ID_COLUMN).alias(f"by_{id_type}")
            ),
            column,
        )

    email, phone, by_email, by_phone = map(
        col, ("email", "phone_number", "by_email", "by_phone")
    )
    new_master_id = coalesce(
        generate_master_id(lit("email"), email), generate_master_id(lit("phone"), phone)
    )
    matched_by = when(by_email.isNotNull(), "email").when(by_phone.isNotNull(), "phone")
    is_new_email = email.isNotNull() & by_email.isNull()
    is_new_phone = phone.isNotNull() & by_phone.isNull()
    return buyers.select(
        col("record_id").alias("doc_id"),
        coalesce(by_email, by_phone, new_master_id).alias(MASTER_ID_COLUMN),
        matched_by.when(new_master_id.isNotNull(), "new")
        .otherwise("none")
        .alias("matched_by"),
        (is_new_email.cast("int") + is_new_phone.cast("int")).alias("new_identifiers"),
        coalesce(by_email != by_phone, lit(False)).alias("has_conflict"),
    )


def compute_order_coverage(orders: DataFrame, graph: DataFrame) -> DataFrame:
    """Count the orders linked to any customer, an account holder and a loyalty member, by month and channel."""
    id_type = col("identifier_type")
    customers = graph.groupBy(MASTER_ID_COLUMN).agg(
        bool_or(id_type == "user_id").alias("has_account"),
        bool_or(id_type == "loyalty_id").alias("is_member"),
    )
    return (
        lookup(
            orders.filter(col("order_timestamp").isNotNull()),
            customers,
            MASTER_ID_COLUMN,
        )
        .groupBy(utc_month("order_timestamp").alias("order_month"), "source_channel")
        .agg(
            count("*").alias("order_count"),
            count(MASTER_ID_COLUMN).alias("identified_orders"),
            count_if("has_account").alias("account_orders"),
            count_if("is_member").alias("member_orders"),
            safe_divide(count(MASTER_ID_COLUMN), count("*")).alias("identified_share"),
        )
    )


def _select_identifiers_of_type(identifiers: DataFrame, id_type: str) -> DataFrame:
    """Filter to one identifier type and rename ``identifier_value`` to the corresponding record column."""
    filtered = identifiers.filter(col("identifier_type") == id_type)
    return filtered.withColumnRenamed("identifier_value", IDENTIFIER_COLUMNS[id_type])
