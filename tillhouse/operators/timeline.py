"""Exact, skew-tolerant window calculations per key: running totals, lag/lead, as-of joins and trailing counts.

A standard window sorts all rows of a key in one task. This module counts the keys first and splits hot keys into
time slices that are sorted in separate tasks. Each slice is seeded with a carry row holding the aggregates of all
earlier slices, so the result matches the unsliced window. Rows within the same few seconds (from a stuck clock, for
example) cannot be sliced further, so they are pre-aggregated by timestamp and the results are joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    floor,
    inline,
    lit,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.times import to_micros
from tillhouse.limits import HOT_KEY_ROWS
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Slices align to ticks of 2 ** TICK_BITS microseconds. A year has about as many ticks as a tick has microseconds.
TICK_BITS = 23

# Maps column names to F.sum, F.min or F.max: aggregates that can also merge their own partial results.
Totals = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys``. ``hot`` holds the ``_hot_hash`` of each key to slice, if any."""

    keys: tuple[str, ...]
    hot: DataFrame | None = None

    @classmethod
    def of(cls, keys: Sequence[str], *dfs: DataFrame) -> Timeline:
        """Create a timeline, detecting hot keys in a single counting pass over the key columns of ``dfs``."""
        hashes_df = union_all(
            df.select(xxhash64(*keys).alias("_hot_hash")) for df in dfs
        )
        counts_df = hashes_df.groupBy("_hot_hash").count()
        hot_keys_df = materialize(
            counts_df.filter(col("count") > HOT_KEY_ROWS.of(hashes_df)).select(
                "_hot_hash"
            )
        )
        return cls(
            tuple(keys),
            None if hot_keys_df.isEmpty() else broadcast_if_small(hot_keys_df),
        )

    def running(self, df: DataFrame, time_col: str, aggs: Totals) -> DataFrame:
        """Replace each column in ``aggs`` with its running aggregate per key, up to and including ``time_col``."""
        return self._accumulate(
            df.withColumn("_at", unix_micros(time_col)), aggs, Window.currentRow
        )

    def previous(
        self, df: DataFrame, time_col: str, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``: a struct of ``time_col`` and ``columns`` from the key's latest strictly earlier row."""
        prepared_df = df.withColumns(
            {"_at": unix_micros(time_col), output_col: struct(time_col, *columns)}
        )
        return self._accumulate(prepared_df, {output_col: F.max}, -1)

    def following(
        self, df: DataFrame, time_col: str, output_col: str, only: Column | None = None
    ) -> DataFrame:
        """Add ``output_col``: the timestamp of the key's next strictly later row that satisfies ``only``, if given."""
        value = col(time_col) if only is None else when(only, col(time_col))
        return self._accumulate(
            df.withColumns({"_at": -unix_micros(time_col), output_col: value}),
            {output_col: F.min},
            -1,
        )

    def as_of(
        self,
        df: DataFrame,
        time_col: str,
        states_df: DataFrame,
        state_time_col: str,
        columns: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col``: a struct of ``state_time_col`` and ``columns`` from the key's state as of ``time_col``.

        The inputs are unioned and sorted rather than joined, which avoids a many-to-many row explosion.
        """
        events_df = states_df.select(
            *self.keys,
            unix_micros(state_time_col).alias("_at"),
            struct(state_time_col, *columns).alias(output_col),
        )
        return self._read_off(df, time_col, events_df, {output_col: F.max})

    def total_before(
        self,
        df: DataFrame,
        time_col: str,
        facts_df: DataFrame,
        fact_time_col: str,
        value_col: str,
    ) -> DataFrame:
        """Add the sum of ``value_col`` over the key's facts strictly before ``time_col``."""
        events_df = facts_df.select(
            *self.keys, (unix_micros(fact_time_col) + 1).alias("_at"), value_col
        )
        return self._read_off(df, time_col, events_df, {value_col: F.sum}).withColumn(
            value_col, coalesce_zero(value_col)
        )

    def count_covering(
        self,
        df: DataFrame,
        time_col: str,
        spans: Mapping[str, DataFrame],
        latest: Sequence[str] = (),
    ) -> DataFrame:
        """Add a column for each entry in ``spans``, counting the key's intervals that contain ``time_col``.

        Intervals run from ``start`` to ``end`` inclusive, in microseconds. All counts share a single sort. Each
        interval column in ``latest`` is also added, as its maximum over the intervals that have started by then.
        """
        events_df = union_all(
            spans_df.select(*self.keys, *latest, _span_deltas(name))
            for name, spans_df in spans.items()
        )
        counts_df = self._read_off(
            df,
            time_col,
            events_df,
            dict.fromkeys(spans, F.sum) | dict.fromkeys(latest, F.max),
        )
        return counts_df.withColumns({name: coalesce_zero(name) for name in spans})

    def _read_off(
        self, df: DataFrame, time_col: str, events_df: DataFrame, aggs: Totals
    ) -> DataFrame:
        probes_df = df.withColumns({"_at": unix_micros(time_col), "_probe": lit(True)})
        combined_df = union_all(
            [probes_df, events_df.dropna(subset=[*self.keys, "_at"])]
        )
        return (
            self._accumulate(combined_df, aggs, Window.currentRow)
            .filter("_probe")
            .drop("_probe")
        )

    def _accumulate(self, df: DataFrame, aggs: Totals, frame_end: int) -> DataFrame:
        """Compute running aggregates ordered by ``_at``, ending ``frame_end`` microseconds from each row."""
        if self.hot is None:
            return df.withColumns(_so_far(aggs, self.keys, "_at", frame_end)).drop(
                "_at"
            )
        is_hot = xxhash64(*self.keys) == col("_hot_hash")
        unsliced_df = df.join(self.hot, is_hot, "left_anti").withColumns(
            _so_far(aggs, self.keys, "_at", frame_end)
        )
        sliced_df = self._accumulate_slices(
            materialize(df.join(self.hot, is_hot, "left_semi")), aggs, frame_end
        )
        return unsliced_df.unionByName(sliced_df.drop("_slice", "_dense")).drop("_at")

    def _accumulate_slices(
        self, df: DataFrame, aggs: Totals, frame_end: int
    ) -> DataFrame:
        df, (any_dense,) = materialize_with_metrics(
            _assign_time_slices(df, self.keys), bool_or("_dense")
        )
        slice_keys = (*self.keys, "_slice")
        slice_totals_df = df.groupBy(*slice_keys).agg(
            (F.min("_at") - 1).alias("_at"), *_total_aggregates(aggs)
        )
        carry_df = materialize(
            slice_totals_df.withColumns(
                _so_far(aggs, self.keys, "_slice", -1) | {"_carry": lit(True)}
            )
        )

        def accumulate_within_slices(subset_df: DataFrame) -> DataFrame:
            seeded_df = union_all([subset_df, carry_df]).withColumns(
                _so_far(aggs, slice_keys, "_at", frame_end)
            )
            return seeded_df.filter(col("_carry").isNull()).drop("_carry")

        if not any_dense:
            return accumulate_within_slices(df)
        is_dense = col("_dense")
        join_key = struct(*self.keys, "_at").alias("_instant")
        timestamp_totals_df = accumulate_within_slices(
            df.filter(is_dense)
            .groupBy(*slice_keys, "_at")
            .agg(*_total_aggregates(aggs))
        )
        dense_df = df.filter(is_dense).drop(*aggs).select("*", join_key)
        dense_result_df = lookup(
            dense_df, timestamp_totals_df.select(join_key, *aggs), "_instant"
        ).drop("_instant")
        return accumulate_within_slices(df.filter(~is_dense)).unionByName(
            dense_result_df
        )


def _span_deltas(count_col: str) -> Column:
    """Emit two rows per interval, with ``count_col`` set to +1 at its start and -1 just after its end."""
    start_event = struct(col("start").alias("_at"), lit(1).alias(count_col))
    end_event = struct((col("end") + 1).alias("_at"), lit(-1).alias(count_col))
    return inline(array(start_event, end_event))


def _assign_time_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_slice``, which increases with ``_at``, and ``_dense``, which flags a single tick over the row limit."""
    max_rows = HOT_KEY_ROWS.of(df)
    tick_rows = col("count")
    tick = struct(
        xxhash64(*keys).alias("key"), shiftright("_at", TICK_BITS).alias("number")
    )
    with_tick_df = df.withColumn("_tick", tick)
    cumulative_rows = F.sum(tick_rows).over(
        Window.partitionBy("_tick.key").orderBy("_tick.number")
    )
    # Using the cumulative count both before and after a tick isolates any tick that crosses a multiple of the limit.
    slice_id = floor((cumulative_rows - tick_rows) / max_rows) + floor(
        cumulative_rows / max_rows
    )
    slices_df = (
        with_tick_df.groupBy("_tick")
        .count()
        .select(
            "_tick", slice_id.alias("_slice"), (tick_rows > max_rows).alias("_dense")
        )
    )
    return lookup(with_tick_df, slices_df, "_tick", "inner").drop("_tick")


def _total_aggregates(aggs: Totals) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in aggs.items()]


def _so_far(
    aggs: Totals, partition_cols: Sequence[str], order_col: str, frame_end: int
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
    return {name: agg_fn(name).over(window) for name, agg_fn in aggs.items()}


def with_trailing_spans(
    df: DataFrame, time_col: str, duration: timedelta, *, same_instant: bool
) -> DataFrame:
    """Add the ``start`` and ``end`` of the interval during which each row is in a trailing window of ``duration``.

    The window's lower bound is inclusive. Its upper bound is inclusive only if ``same_instant`` is set.
    """
    micros = unix_micros(time_col)
    return df.withColumns(
        {
            "start": micros if same_instant else micros + 1,
            "end": micros + to_micros(duration),
        }
    )
