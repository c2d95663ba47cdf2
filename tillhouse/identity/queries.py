"""Identity resolution queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.cleanse.customers import cleanse_account_records, get_latest_accounts
from tillhouse.cleanse.orders import ORDER_COLUMNS
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.identity.identifiers import (
    SHARING_LIMIT,
    profile_identifiers,
    compute_order_coverage,
    resolve_buyers,
    stitch_excluding_identifiers,
)
from tillhouse.identity.lookalikes import (
    SIMILARITY_THRESHOLD,
    find_fuzzy_pairs,
    link_buyers,
    find_similar_pairs,
)
from tillhouse.identity.trust import stitch_by_trust
from tillhouse.identity.upkeep import classify_graph_changes, repointed, update_graph
from tillhouse.plans.dates import BATCH_START
from tillhouse.plans.views import Views
from tillhouse.sources.tables import read_table
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.merge import merge
from tillhouse.storage.scratch import materialize


def silver_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the stored identity graph, mapping every account and buyer identifier to a master id."""
    return _load_graph(spark, Views(spark, data_dir))["silver.identity_graph"].read()


def identity_identifiers(
    spark: SparkSession, data_dir: str, sharing_limit: int = SHARING_LIMIT
) -> DataFrame:
    """Return the trust rank and usage statistics of every loyalty id, email and phone number."""
    return profile_identifiers(Views(spark, data_dir).sightings, sharing_limit)


def identity_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that resolve to a customer, by month and channel."""
    views = Views(spark, data_dir)
    return compute_order_coverage(views.orders, views.graph)


def identity_batch_lookup(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Resolve each marketplace buyer from ``batch_start`` onward against the pre-batch graph."""
    batch = Views(spark, data_dir, since=batch_start).buyers
    return resolve_buyers(batch, Views(spark, data_dir, before=batch_start).graph)


def identity_graph_upsert(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Upsert records from ``batch_start`` onward and return the graph with each identifier's outcome."""
    graph = _graph_in_two_loads(spark, data_dir, batch_start)["silver.identity_graph"]
    return classify_graph_changes(graph.read(version=1), graph.read())


def identity_master_merges(
    spark: SparkSession, data_dir: str, batch_start: str = BATCH_START
) -> DataFrame:
    """Return the customer merges caused by records from ``batch_start`` onward, after reassigning affected orders."""
    lake = _graph_in_two_loads(spark, data_dir, batch_start)
    orders = lake["silver.orders"]
    merges = lake["silver.master_merges"].read()
    historical_orders = Views(spark, data_dir, before=batch_start).conformed_orders
    resolved_orders = assign_master_ids(
        historical_orders, lake["silver.identity_graph"].read(version=1)
    )
    orders.overwrite(
        resolved_orders.select("order_id", MASTER_ID_COLUMN, *ORDER_COLUMNS)
    )
    orders_before_merge = orders.read()
    merge(orders, repointed(orders_before_merge, merges), ["order_id"])

    order_counts = orders_before_merge.groupBy(
        col(MASTER_ID_COLUMN).alias("retired_master_id")
    ).count()
    return merges.join(order_counts, "retired_master_id", "left").select(
        "retired_master_id",
        "surviving_master_id",
        "identifiers_moved",
        coalesce_zero("count").alias("orders_moved"),
    )


def _graph_in_two_loads(
    spark: SparkSession, data_dir: str, batch_start: str
) -> Lakehouse:
    return _load_graph(
        spark,
        Views(spark, data_dir, before=batch_start),
        Views(spark, data_dir, since=batch_start),
    )


def _load_graph(spark: SparkSession, *batches: Views) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    for views in batches:
        update_graph(
            lake["silver.identity_graph"], lake["silver.master_merges"], views.sightings
        )
    return lake


def identity_guarded_stitch(
    spark: SparkSession, data_dir: str, sharing_limit: int = SHARING_LIMIT
) -> DataFrame:
    """Resolve each account's master id, excluding overshared identifiers and writing them to a report table."""
    records = materialize(Views(spark, data_dir).sightings.drop("name", "address"))
    report_table = Lakehouse.scratch(spark)["silver.ignored_identifiers"]
    report_table.overwrite(
        profile_identifiers(records, sharing_limit).filter("overshared")
    )
    return stitch_excluding_identifiers(records, report_table.read())


def identity_trust_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts one trust level at a time, strongest first, without merging distinct loyalty customers."""
    return stitch_by_trust(
        cleanse_account_records(Views(spark, data_dir).raw("user_extracts"))
    )


def identity_fuzzy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account pairs with an edit distance of at most 2 on name and 3 on address."""
    return find_fuzzy_pairs(
        get_latest_accounts(read_table(spark, data_dir, "user_extracts"))
    )


def identity_similar_pairs_approx(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return account pairs with similar names and addresses. Scores are exact, but a few pairs may be missed."""
    return find_similar_pairs(
        get_latest_accounts(read_table(spark, data_dir, "user_extracts")), threshold
    )


def identity_heuristic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest fuzzy-matched account for each marketplace buyer not linked to one by an identifier."""
    views = Views(spark, data_dir)
    return link_buyers(
        views.buyers, get_latest_accounts(views.raw("user_extracts")), views.graph
    )
