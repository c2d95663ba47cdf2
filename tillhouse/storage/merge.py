"""Insert, upsert and aggregate merges into a table.

A merge writes only changed rows, which are periodically compacted into their partitions. The target table is filtered
by the batch's keys without being shuffled. For large batches, only rows whose key may already exist are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.functions.rows import any_of, differs_from
from tillhouse.limits import MERGES_PER_COMPACTION
from tillhouse.operators.evolution import conform, evolve_schema, union_all
from tillhouse.operators.joins import broadcast_if_small, broadcast_size
from tillhouse.operators.ranking import first_by_key
from tillhouse.operators.sieve import KeyFilter
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.table import ADDED, DELETED, Watermarks, Table

# Update condition: takes the target row as a struct and returns whether the batch row replaces it.
UpdateRule = Callable[[Column], Column]


def when_changed(columns: Sequence[str]) -> UpdateRule:
    """Return a rule that updates the target row if any of the columns differs."""
    return lambda target: differs_from(target, columns)


def when_newer(*order_by: str) -> UpdateRule:
    """Return a rule that updates the target row only if the batch row sorts after it. Nulls sort first."""
    return lambda target: struct(*order_by) > struct(
        *(target[name].alias(name) for name in order_by)
    )


def insert_new(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    marks: Watermarks | None = None,
    *,
    keys_stay_put: bool = False,
) -> None:
    """Append the batch rows whose key is not in the table. Existing files are not modified.

    The batch must have unique, non-null keys. Set ``keys_stay_put`` only if a key always maps to the same
    partition; the target scan is then pruned to the batch's partitions.
    """
    if table.partitions:
        batch, key_filter = _materialize_with_keys(batch, keys)
        target_df = key_filter.candidates(
            _read_merge_target(table, batch, keys_stay_put)
        )
        if key_filter.large:
            batch = KeyFilter.of_distinct(target_df, *keys).apart_from(batch)
        else:
            batch = batch.join(target_df, list(keys), "left_anti")
        if (
            table.head.revisions
            and not (batch := materialize(batch))
            .join(table.revised_keys(), list(keys))
            .isEmpty()
        ):
            # Compact first, or a pending tombstone would hide the reinserted row.
            table.fold()
    table.append(batch, marks)


def merge_aggregates(
    table: Table,
    partials_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    marks: Watermarks,
) -> DataFrame:
    """Merge partial aggregates into the table, once per ``marks``, and return the totals for the affected keys.

    ``agg_funcs`` maps columns to aggregate functions. The other columns form the key and must determine the partition.
    """
    keys = [name for name in partials_df.columns if name not in agg_funcs]
    if not table.partitions:
        table.append(partials_df, marks)
        return table.read()
    partials_df, key_filter = _materialize_with_keys(partials_df, keys)
    target_df = _read_merge_target(table, partials_df, keys_stay_put=True)
    matched_df = target_df.join(
        broadcast_if_small(key_filter.keys, key_filter.size), keys, "left_semi"
    )
    if table.reached(marks):
        return matched_df
    grouped = partials_df.unionByName(matched_df).groupBy(keys)
    totals_df = materialize(
        grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
    )
    _commit_changes(table, totals_df.withColumn(DELETED, lit(False)), keys, marks)
    return totals_df


def merge(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    update: UpdateRule | None = None,
    scope: DataFrame | None = None,
    marks: Watermarks | None = None,
    keys_stay_put: bool = False,
) -> None:
    """Upsert a batch with unique, non-null keys in a single commit.

    A batch row replaces the entire target row when ``update`` holds: by default, when any value differs.
    ``scope`` is a ``build_key_set`` result over a subset of the key columns and must cover every batch key already in
    the table. The batch is treated as a full snapshot of that scope: in-scope target rows missing from the batch are
    deleted. See ``insert_new`` for ``keys_stay_put``.
    """
    keys = list(keys)
    if not table.partitions:
        table.overwrite(batch, marks)
        return

    update = update or when_changed(
        [name for name in batch.columns if name not in keys]
    )
    if scope is None:
        batch, key_filter = _materialize_with_keys(batch, keys)
        target_df = key_filter.candidates(
            _read_merge_target(table, batch, keys_stay_put)
        )
        join_type = "left"
    else:
        key_filter = KeyFilter.of(scope)
        batch = materialize(batch) if key_filter.large else batch
        target_df = key_filter.among(table.read())
        join_type = "full"
    schema = evolve_schema(table.schema, batch.schema)
    batch, target_df, insert_dfs = (
        conform(batch, schema),
        conform(target_df, schema),
        [],
    )
    has_key = ~any_of(col(key).isNull() for key in keys)
    if key_filter.large:
        target_df = materialize(target_df)
        duplicates_df = (
            batch.groupBy(keys).agg(count("*").alias("_rows")).filter("_rows > 1")
        )
        batch, unmatched_df = KeyFilter.of_distinct(
            target_df.select(keys).union(duplicates_df.select(keys)), *keys
        ).split(batch)
        insert_dfs = [unmatched_df.withColumns({DELETED: lit(False), ADDED: has_key})]
    target_df = target_df.select(*keys, struct("*").alias("_stored"))
    is_new = col("_stored").isNull()
    joined_df = (
        first_by_key(batch, keys, keys)
        .withColumn("_offered", lit(True))
        .join(target_df, keys, join_type)
    )
    joined_df = joined_df.withColumns(
        {DELETED: col("_offered").isNull(), ADDED: is_new & has_key}
    )
    changes_df = joined_df.filter(col(DELETED) | is_new | update(col("_stored")))
    _commit_changes(
        table,
        union_all([materialize(changes_df.drop("_stored", "_offered")), *insert_dfs]),
        keys,
        marks,
    )


def _commit_changes(
    table: Table, changes_df: DataFrame, keys: Sequence[str], marks: Watermarks | None
) -> None:
    if not changes_df.isEmpty():
        table.revise(changes_df, keys, marks)
    else:
        table.advance(marks, changes_df.drop(DELETED, ADDED).schema)
    if table.unfolded_merges >= MERGES_PER_COMPACTION.of(changes_df):
        table.fold()


def _materialize_with_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, KeyFilter]:
    """Materialize a DataFrame and return it with a ``KeyFilter`` over its keys."""
    df, (size,) = materialize_with_metrics(df, broadcast_size(keys))
    return df, KeyFilter(df.select(*keys), size)


def _read_merge_target(
    table: Table, batch: DataFrame, keys_stay_put: bool
) -> DataFrame:
    return table.read(partitions=table.partitions_of(batch) if keys_stay_put else None)
