"""Erasure by anonymisation: PII is removed, while rows, keys, timestamps and amounts are kept so sales reconcile.

Each erasure function drops the table's history, because earlier versions still contain the PII. It returns the
superseded folders written by earlier runs; erasure is complete once the storage retention process has deleted them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, lit, struct, when

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.rows import any_of
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.operators.joins import lookup, is_broadcast_enabled
from tillhouse.operators.sieve import KeyFilter
from tillhouse.privacy.personal import (
    BRONZE_TABLES,
    ADDITIONAL_TABLES,
    PersonalDataSpec,
)
from tillhouse.privacy.register import erased_ids, register_erased_ids
from tillhouse.privacy.requests import (
    ERASURE,
    get_requests_by_type,
    get_request_subjects,
)
from tillhouse.storage.catalog import refresh_catalog_entries
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.layout import balanced, labelled
from tillhouse.storage.merge import insert_new
from tillhouse.storage.scratch import intermediates
from tillhouse.storage.table import Table

IDENTITY_GRAPH_TABLE = "silver.identity_graph"


def flag_erased(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Add a boolean ``erased`` column that is true where ``id_column`` is in ``ids``, which must be distinct."""
    return _join_erased_flag(df, id_column, _listed(ids))


def _listed(ids: DataFrame) -> KeyFilter:
    return KeyFilter.of(
        ids.select(col(ids.columns[0]).cast("string").alias("_erased_id"))
    )


def _join_erased_flag(df: DataFrame, id_column: str, id_filter: KeyFilter) -> DataFrame:
    keyed_df = df.withColumn("_erased_id", expr(id_column).cast("string"))
    flagged_df = id_filter.lookup(
        keyed_df, id_filter.keys.withColumn("erased", lit(True))
    )
    return flagged_df.withColumn("erased", col("erased").isNotNull()).drop("_erased_id")


def anonymize(table: Table, spec: PersonalDataSpec, ids: DataFrame) -> list[str]:
    """Redact or nullify the PII columns of the rows that match ``ids``."""
    replacements = spec.replacements()
    needs_erasure = col("erased") & any_of(
        ~col(name).eqNullSafe(value) for name, value in replacements.items()
    )
    redacted_columns = {
        name: when(needs_erasure, value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return _scrub(
        table,
        spec.column,
        ids,
        needs_erasure,
        lambda df: df.withColumns(redacted_columns),
    )


def erase_contacts(graph: Table, master_ids: DataFrame) -> list[str]:
    """Delete these customers' emails and phone numbers from the identity graph. Accounts keep their master ID."""
    needs_erasure = col("erased") & col("identifier_type").isin("email", "phone")
    return _scrub(
        graph,
        MASTER_ID_COLUMN,
        master_ids,
        needs_erasure,
        lambda df: df.filter(~needs_erasure),
    )


def _scrub(
    table: Table,
    id_column: str,
    ids: DataFrame,
    needs_erasure: Column,
    erase_fn: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Apply ``erase_fn`` only to partitions with rows matching ``needs_erasure``, then drop the table history."""
    id_filter = _listed(ids)

    def scrub_partitions(df: DataFrame) -> DataFrame:
        # A broadcast join preserves the input files' partitioning, so the rows can be written back without a shuffle.
        apply_layout = labelled if is_broadcast_enabled(df) else balanced
        return apply_layout(
            erase_fn(_join_erased_flag(df, id_column, id_filter)).drop("erased"),
            table.layout,
        )

    # Compact first: rows superseded by a revision are still present in the data files.
    table.fold()
    if partitions := table.partitions_of(
        _join_erased_flag(table.read(), id_column, id_filter).filter(needs_erasure)
    ):
        table.rewrite(partitions, scrub_partitions)
    return table.drop_history()


def erase_tables(lake: Lakehouse, specs: Sequence[PersonalDataSpec]) -> list[str]:
    """Anonymise the customers in the erasure register across the identity graph and the given tables.

    Tables that do not exist are skipped; the others have their catalog entries refreshed.
    """

    def erase_table(name: str) -> list[str]:
        superseded_folders = (
            erase_contacts(lake[name], erased_ids(lake, "master"))
            if name == IDENTITY_GRAPH_TABLE
            else []
        )
        for spec in specs:
            if spec.table == name:
                superseded_folders = anonymize(
                    lake[name], spec, erased_ids(lake, spec.owner)
                )
        refresh_catalog_entries(lake, name)
        return superseded_folders

    table_names = [
        name
        for name in {IDENTITY_GRAPH_TABLE, *(spec.table for spec in specs)}
        if lake[name].exists
    ]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(lake.spark)(erase_table), name)
            for name in table_names
        ]
    return sorted(folder for future in futures for folder in future.result())


def erase_all_layers(lake: Lakehouse, requests: DataFrame) -> list[str]:
    """Register the erasure requests, apply them to every layer and log them. Run after the other jobs have caught up.

    Subsequent loads redact these customers' rows and no longer update their stored profiles and versions.
    """
    with intermediates():
        graph = lake[IDENTITY_GRAPH_TABLE].read()
        register_erased_ids(lake, get_request_subjects(requests, graph, ERASURE), graph)
        superseded_folders = erase_tables(lake, BRONZE_TABLES + ADDITIONAL_TABLES)
        log_erasures(
            lake["audit.erasures"],
            requests,
            lake[IDENTITY_GRAPH_TABLE].read(),
            lake["gold.dim_users"].read(),
        )
    return superseded_folders


def log_erasures(
    audit_table: Table, requests: DataFrame, graph: DataFrame, versions: DataFrame
) -> None:
    """Append each new erasure request to the audit log, with counts of affected versions and accounts but no PII.

    The status is ``applied`` for a customer's first request, ``repeat`` for later ones, and ``unknown_subject``
    if the requesting account is unknown.
    """
    erasure_requests = get_requests_by_type(requests, graph, ERASURE)
    accounts = graph.filter(col("identifier_type") == "user_id")
    count_sources = {"versions_redacted": versions, "accounts_covered": accounts}
    first_requests = erasure_requests.groupBy(MASTER_ID_COLUMN).agg(
        F.min(struct("requested_at", "request_id")).request_id.alias("first_id")
    )
    for name, df in count_sources.items():
        first_requests = first_requests.join(
            df.groupBy(MASTER_ID_COLUMN).agg(count("*").alias(name)),
            MASTER_ID_COLUMN,
            "left",
        )
    is_first_request = col("request_id") == col("first_id")
    audit_entries = lookup(erasure_requests, first_requests, MASTER_ID_COLUMN).select(
        "request_id",
        "requested_at",
        MASTER_ID_COLUMN,
        when(col(MASTER_ID_COLUMN).isNull(), "unknown_subject")
        .when(is_first_request, "applied")
        .otherwise("repeat")
        .alias("status"),
        *(
            coalesce_zero(when(is_first_request, col(name))).alias(name)
            for name in count_sources
        ),
        current_timestamp().alias("logged_at"),
    )
    insert_new(audit_table, audit_entries, ["request_id"])
