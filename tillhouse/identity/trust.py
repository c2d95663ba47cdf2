"""Stitch accounts in descending order of trust: loyalty id, email, phone, then name and address.

A lower-trust match may add accounts to a loyalty customer, but never merges two loyalty customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.cleanse.customers import ACCOUNT, MARKETPLACE
from tillhouse.identity.graph import (
    DOCUMENT_ID,
    GRAPH_KEY,
    MASTER_ID_COLUMN,
    generate_master_id,
)
from tillhouse.identity.identifiers import (
    SHAREABLE_IDENTIFIER_COLUMNS,
    SHARING_LIMIT,
    profile_identifiers,
    explode_identifiers,
    nullify_identifiers,
)
from tillhouse.identity.lookalikes import find_closest_accounts, build_fuzzy_match_edges
from tillhouse.operators.components import (
    connected_components,
    relabel_edges,
    star_edges,
)
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ranking import latest_by_key
from tillhouse.storage.scratch import materialize

LOYALTY_LEVEL = 1


def build_trusted_graph(
    records: DataFrame, sharing_limit: int = SHARING_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Build the identity graph using all trust levels, and return it along with the excluded identifiers.

    An identifier is excluded if it belongs to multiple customers, or if it appears on more than ``sharing_limit``
    accounts, in which case it is not used for matching either. Accounts and marketplace documents appear in the graph
    under their source ids. A master id is derived from the customer's smallest user id, or else smallest document id.
    """
    overshared = materialize(
        profile_identifiers(records, sharing_limit).filter("overshared")
    )
    cleaned_records = materialize(nullify_identifiers(records, overshared))
    accounts, buyers = (
        cleaned_records.filter(col("record_type") == record_type)
        for record_type in (ACCOUNT, MARKETPLACE)
    )
    account_masters = stitch_by_trust(accounts).select(
        "user_id",
        generate_master_id(lit("user_id"), "group_id").alias(MASTER_ID_COLUMN),
    )

    buyers = materialize(_match_buyers_to_accounts(buyers.drop("user_id"), accounts))
    buyer_masters = lookup(buyers, account_masters, "user_id", "inner").select(
        "record_id", MASTER_ID_COLUMN
    )
    buyer_masters = buyer_masters.union(
        _stitch_unmatched_buyers(buyers.filter(col("user_id").isNull()))
    )
    record_masters = buyer_masters.withColumn("record_type", lit(MARKETPLACE))
    record_masters = record_masters.union(
        account_masters.select(
            col("user_id").cast("string"), MASTER_ID_COLUMN, lit(ACCOUNT)
        )
    )
    resolved_records = materialize(
        lookup(
            records.drop("name", "address"),
            record_masters,
            ["record_type", "record_id"],
        )
    )

    last_seen = F.max("received_at").alias("last_seen_timestamp")
    id_type = when(col("record_type") == ACCOUNT, "user_id").otherwise(DOCUMENT_ID)
    source_ids = (
        resolved_records.dropna(subset=[MASTER_ID_COLUMN])
        .groupBy(id_type, "record_id", MASTER_ID_COLUMN)
        .agg(last_seen)
    )
    identifier_masters = (
        explode_identifiers(resolved_records, MASTER_ID_COLUMN)
        .groupBy(*GRAPH_KEY, MASTER_ID_COLUMN)
        .agg(F.max("received_at").alias("received_at"))
    )
    identifier_stats = identifier_masters.groupBy(*GRAPH_KEY).agg(
        F.min(MASTER_ID_COLUMN).alias(MASTER_ID_COLUMN),
        last_seen,
        count(MASTER_ID_COLUMN).alias("customer_count"),
    )
    overshared_flags = broadcast_if_small(overshared.select(*GRAPH_KEY, "overshared"))
    identifier_stats = materialize(
        lookup(identifier_stats, overshared_flags, GRAPH_KEY).fillna(
            {"overshared": False}
        )
    )
    graph = identifier_stats.filter("customer_count = 1 AND NOT overshared").select(
        *GRAPH_KEY, MASTER_ID_COLUMN, "last_seen_timestamp"
    )
    return graph.union(source_ids), identifier_stats.filter(
        "customer_count > 1 OR overshared"
    ).drop(MASTER_ID_COLUMN)


def stitch_by_trust(records: DataFrame) -> DataFrame:
    """Return each account's group, the weakest trust level that expanded it, and whether a merge was ``blocked``."""
    account_identifiers = materialize(
        records.select("user_id", *SHAREABLE_IDENTIFIER_COLUMNS.values()).distinct()
    )
    edges_by_level = [
        star_edges(account_identifiers.dropna(subset=[column]), [column], "user_id")
        for column in SHAREABLE_IDENTIFIER_COLUMNS.values()
    ]
    edges_by_level.append(build_fuzzy_match_edges(_latest(records)))

    accounts = account_identifiers.groupBy("user_id").agg(
        col("user_id").alias("group_id"),
        (count("loyalty_id") > 0).alias("loyal"),
        lit(None).cast("int").alias("weakest_level"),
        lit(False).alias("blocked"),
    )
    for level, edges in enumerate(edges_by_level, LOYALTY_LEVEL):
        accounts = materialize(_merge_linked_groups(accounts, edges, level))
    group_sizes = accounts.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(accounts, group_sizes, "group_id").select(
        "user_id", "group_id", "group_size", "weakest_level", "blocked"
    )


def _merge_linked_groups(
    accounts: DataFrame, edges: DataFrame, level: int
) -> DataFrame:
    """Merge each cluster of linked groups, unless it contains multiple loyalty customers."""
    if level > LOYALTY_LEVEL:
        edges = relabel_edges(edges, accounts, "user_id", "group_id")
    clusters = connected_components(edges).toDF("group_id", "cluster")
    if level == LOYALTY_LEVEL:
        merge_decisions = clusters.withColumn("merged", lit(True))
    else:
        loyalty_groups = accounts.filter("loyal").select("group_id", "loyal").distinct()
        clusters = materialize(clusters.join(loyalty_groups, "group_id", "left"))
        cluster_decisions = clusters.groupBy("cluster").agg(
            (count("loyal") <= 1).alias("merged")
        )
        merge_decisions = lookup(clusters.drop("loyal"), cluster_decisions, "cluster")
    is_merged = col("merged")
    column_updates = {
        "group_id": when(is_merged, col("cluster")).otherwise(col("group_id")),
        "weakest_level": when(is_merged, level).otherwise(col("weakest_level")),
        "blocked": col("blocked") | is_merged.eqNullSafe(False),
    }
    return (
        lookup(accounts, merge_decisions, "group_id")
        .withColumns(column_updates)
        .drop("cluster", "merged")
    )


def _latest(records: DataFrame) -> DataFrame:
    return latest_by_key(records, ["user_id"], ["received_at"])


def _match_buyers_to_accounts(buyers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each buyer's ``user_id``, trying email, phone, other buyers with the same email, then fuzzy matching."""
    for column in ("email", "phone_number"):
        buyers = lookup(
            buyers,
            accounts.groupBy(column).agg(F.min("user_id").alias(f"by_{column}")),
            column,
        )
    peer_matches = buyers.groupBy("email").agg(
        F.min("by_phone_number").alias("by_peers")
    )
    matched_user_id = coalesce("by_email", "by_phone_number", "by_peers")
    buyers = materialize(
        lookup(buyers, peer_matches, "email").withColumn("user_id", matched_user_id)
    )
    fuzzy_matches = find_closest_accounts(
        buyers.filter(col("user_id").isNull()), _latest(accounts)
    )
    fuzzy_matches = fuzzy_matches.select(
        col("doc_id").alias("record_id"), col("user_id").alias("by_looks")
    )
    return lookup(buyers, fuzzy_matches, "record_id").withColumn(
        "user_id", coalesce("user_id", "by_looks")
    )


def _stitch_unmatched_buyers(buyers: DataFrame) -> DataFrame:
    """Assign master ids to unmatched buyers, grouped by shared email or phone. Buyers with neither are dropped."""
    identifiers = explode_identifiers(buyers, "record_id")
    components = connected_components(
        star_edges(identifiers, GRAPH_KEY, "record_id")
    ).withColumnRenamed("node", "record_id")
    labeled_buyers = lookup(
        buyers.dropna(how="all", subset=["email", "phone_number"]),
        components,
        "record_id",
    )
    return labeled_buyers.select(
        "record_id",
        generate_master_id(lit(DOCUMENT_ID), coalesce("component", "record_id")),
    )
