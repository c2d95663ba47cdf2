"""Detect deleted accounts and merge late-arriving changes into the SCD Type 2 account history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from tillhouse.cleanse.customers import PROFILE_ATTRIBUTES, account_history
from tillhouse.operators.comparison import compare_snapshots
from tillhouse.operators.joins import among, build_key_set, lookup
from tillhouse.operators.timeline import Timeline
from tillhouse.storage.merge import merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Watermarks, Table

HISTORY_KEY = ("user_id", "effective_date")


def diff_snapshots(users: DataFrame) -> DataFrame:
    """Compare each full extract with the previous one. Hourly extracts do not capture account deletions."""
    full_extracts = users.filter("full_extract")
    next_snapshots = _next_snapshots(full_extracts)
    snapshots = full_extracts.select(
        "extracted_at", "user_id", *PROFILE_ATTRIBUTES
    ).distinct()
    older = lookup(snapshots, next_snapshots, "extracted_at", "inner")
    newer = among(
        snapshots.withColumnRenamed("extracted_at", "snapshot_time"),
        next_snapshots.select("snapshot_time"),
    )
    changes = compare_snapshots(
        older, newer, ["snapshot_time", "user_id"], sorted(PROFILE_ATTRIBUTES)
    )
    return changes.select("snapshot_time", "user_id", "change_kind", "changed_columns")


def find_deleted_accounts(users: DataFrame) -> DataFrame:
    """Return deleted accounts with ``deleted_at``, the time of the first full extract after each was last seen."""
    last_seen = users.groupBy("user_id").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    deleted_accounts = lookup(
        last_seen, _next_snapshots(users), "extracted_at", "inner"
    )
    return deleted_accounts.select("user_id", col("snapshot_time").alias("deleted_at"))


def _next_snapshots(users: DataFrame) -> DataFrame:
    """Map each ``extracted_at`` to the ``snapshot_time`` of the next full extract, omitting those that have none."""
    extracts = users.groupBy("extracted_at").agg(
        bool_or("full_extract").alias("full"), lit("users").alias("feed")
    )
    extracts = materialize(extracts)
    paired = Timeline.of(["feed"], extracts).following(
        extracts, "extracted_at", "snapshot_time", only=col("full")
    )
    return build_key_set(paired.dropna(), "extracted_at", "snapshot_time")


def close_deleted(history: Table, users: DataFrame) -> None:
    """Expire the current version of each deleted account. ``end_date`` is never earlier than ``effective_date``."""
    open_versions = (
        history.read()
        .filter("is_current")
        .join(find_deleted_accounts(users), "user_id")
    )
    expiry_columns = {
        "end_date": greatest("deleted_at", "effective_date"),
        "is_current": lit(False),
    }
    merge(
        history,
        open_versions.withColumns(expiry_columns).drop("deleted_at"),
        HISTORY_KEY,
    )


def merge_account_changes(
    history: Table,
    prior_extracts: DataFrame,
    batch: DataFrame,
    watermarks: Watermarks | None = None,
) -> None:
    """Merge a batch of user extracts into the history table built from ``prior_extracts``.

    A backdated change can split, shorten or remove any version, so the history of each account in the batch is
    rebuilt from all of its extracts. Other accounts are unaffected.
    """
    affected_ids = build_key_set(batch, "user_id")
    extracts = among(prior_extracts, affected_ids).unionByName(batch)
    merge(
        history,
        account_history(extracts),
        HISTORY_KEY,
        scope=affected_ids,
        marks=watermarks,
    )


def classify_history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each post-merge version with an ``outcome``: ``inserted``, ``expired``, ``repaired`` or ``kept``."""
    change_kind = col("change_kind")
    outcome = (
        when(change_kind == "inserted", "inserted")
        .when(col("old.is_current") & ~col("new.is_current"), "expired")
        .when(change_kind == "updated", "repaired")
        .otherwise("kept")
    )
    changes = compare_snapshots(
        before, after, HISTORY_KEY, ["end_date", "is_current", *PROFILE_ATTRIBUTES]
    )
    return changes.filter(change_kind != "deleted").select(
        *HISTORY_KEY, "new.*", outcome.alias("outcome")
    )
