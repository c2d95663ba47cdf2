"""Maintain the stored identity graph and propagate its merges to tables that reference master ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, when
from pyspark.sql.types import StructType

from tillhouse.identity.graph import (
    GRAPH_KEY,
    MASTER_ID_COLUMN,
    assign_master_ids,
    extend,
    stitch_identities,
)
from tillhouse.operators.joins import apart_from, build_key_set, lookup
from tillhouse.operators.ranking import latest_by_key
from tillhouse.operators.sieve import KeyFilter
from tillhouse.storage.merge import merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table

MERGE_LOG_SCHEMA = "retired_master_id string, surviving_master_id string, identifiers_moved bigint, merged_at timestamp"
TRUSTED_GRAPH_MARKER = "by trust"


def update_graph(
    graph: Table,
    merge_log: Table,
    records: DataFrame,
    watermarks: Watermarks | None = None,
) -> None:
    """Upsert the identifiers of new records into the graph and log any resulting customer merges.

    The log is written first, so no merge goes unlogged if the job fails between the two writes.
    """
    if is_trusted(graph):
        raise ValueError(
            f"{graph.name} is stitched by trust, which only a batch run can bring up to date"
        )
    if graph.reached(watermarks or {}):
        return
    if not graph.partitions:
        merge_log.create(StructType.fromDDL(MERGE_LOG_SCHEMA))
        graph.overwrite(stitch_identities(records), watermarks)
        return
    extension = extend(graph.read(), records)
    merge_log.append(
        extension.merges.withColumn("merged_at", current_timestamp()), watermarks
    )
    merge(graph, extension.rows, GRAPH_KEY, marks=watermarks)


def is_trusted(graph: Table) -> bool:
    """Return whether the graph was last written by ``regroup_by_trust``."""
    return TRUSTED_GRAPH_MARKER in graph.head.marks


def regroup_by_trust(
    graph: Table,
    rows: DataFrame,
    preserved_rows: DataFrame | None,
    watermarks: Watermarks,
) -> None:
    """Sync the stored graph with ``rows`` from ``build_trusted_graph``, leaving ``preserved_rows`` unchanged.

    A new record can split customers as well as merge them, so the whole graph is compared. Only changes are written.
    """
    if preserved_rows is not None:
        rows = apart_from(rows, preserved_rows.select(*GRAPH_KEY)).unionByName(
            preserved_rows
        )
    full_scope = (
        build_key_set(graph.read(), "identifier_type") if graph.exists else None
    )
    merge(
        graph,
        rows,
        GRAPH_KEY,
        scope=full_scope,
        marks={**watermarks, TRUSTED_GRAPH_MARKER: 1},
    )


def resolve_surviving_masters(merges: DataFrame) -> DataFrame:
    """Map each retired ``master_user_id`` in the log to its final ``survivor`` by following later merges.

    Earlier merges are not followed, because an id can be reissued after the identifier it hashes has been erased.
    """
    latest_merges = latest_by_key(merges, ["retired_master_id"], ["merged_at"])
    edges = latest_merges.selectExpr(
        f"retired_master_id AS {MASTER_ID_COLUMN}",
        "surviving_master_id AS survivor",
        "merged_at AS since",
        "merged_at AS until",
    )
    has_later_merge = col("next.since") > col("until")
    column_updates = {
        column: when(has_later_merge, col("next")[column]).otherwise(col(column))
        for column in ("survivor", "until")
    }
    while True:
        next_hops = edges.select(
            col(MASTER_ID_COLUMN).alias("survivor"),
            struct("survivor", "since", "until").alias("next"),
        )
        joined = materialize(lookup(edges, next_hops, "survivor"))
        edges = joined.withColumns(column_updates).drop("next")
        if joined.filter(has_later_merge).isEmpty():
            return edges.select(MASTER_ID_COLUMN, "survivor")


def repointed(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the rows that reference a retired master id, updated to the surviving id."""
    survivors = resolve_surviving_masters(merges)
    affected_rows = lookup(
        KeyFilter.of(survivors.select(MASTER_ID_COLUMN)).candidates(rows),
        survivors,
        MASTER_ID_COLUMN,
        "inner",
    )
    return affected_rows.withColumn(MASTER_ID_COLUMN, col("survivor")).select(
        rows.columns
    )


def adopted(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Backfill missing master ids from the new graph rows in ``accounts``, returning only the updated rows."""
    unresolved_rows = rows.filter(
        col(MASTER_ID_COLUMN).isNull() & col("user_id").isNotNull()
    ).drop(MASTER_ID_COLUMN)
    return assign_master_ids(unresolved_rows, accounts, "inner")


def find_reassigned_rows(rows: DataFrame, graph: DataFrame) -> DataFrame:
    """Resolve rows against a trust-based graph and return those whose master id changed, including to null."""
    resolved_rows = assign_master_ids(
        rows.withColumnRenamed(MASTER_ID_COLUMN, "_before"), graph, by_document=True
    )
    return resolved_rows.filter(~col(MASTER_ID_COLUMN).eqNullSafe(col("_before"))).drop(
        "_before"
    )


def classify_graph_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the updated graph with each identifier's previous master id and ``outcome``.

    Existing identifiers are ``kept`` or ``moved``. New ones are ``linked`` if their master id existed, else ``created``.
    """
    previous_master_id = col("previous_master_user_id")
    stored_masters = before.select(
        MASTER_ID_COLUMN, lit(True).alias("_stored")
    ).distinct()
    outcome = when(previous_master_id == col(MASTER_ID_COLUMN), "kept").when(
        previous_master_id.isNotNull(), "moved"
    )
    previous_assignments = before.select(
        *GRAPH_KEY, col(MASTER_ID_COLUMN).alias("previous_master_user_id")
    )
    joined = after.join(previous_assignments, list(GRAPH_KEY), "left")
    return lookup(joined, stored_masters, MASTER_ID_COLUMN).select(
        *after.columns,
        previous_master_id,
        outcome.when(col("_stored"), "linked").otherwise("created").alias("outcome"),
    )
