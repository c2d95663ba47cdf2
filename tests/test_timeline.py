"""Tests that time-ordered operations match brute force for regular keys, sliced hot keys and tied timestamps."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tests.building import at, create_df
from tests.comparing import collect_sorted_rows
from tillhouse.operators.history import (
    lookup_as_of,
    number_versions,
    build_scd2_versions,
)
from tillhouse.operators.timeline import Timeline, with_trailing_spans

COLUMNS = "id int, key string, time timestamp, value bigint"
START = at("2025-01-01")
TICK = timedelta(microseconds=1)


def generate_skewed_rows(seed):
    """Generate bursts ten seconds apart. Two hot keys get about a third of the rows each; one has only two timestamps."""
    rng = random.Random(seed)
    keys = [rng.choice(["hot", "stuck", f"k{rng.randrange(30)}"]) for _ in range(300)]
    ticks = [
        (
            rng.randrange(2)
            if key == "stuck"
            else rng.randrange(8) * 10**7 + rng.randrange(20)
        )
        for key in keys
    ]
    return [
        (row_id, key, START + tick * TICK, rng.randrange(-5, 9))
        for row_id, (key, tick) in enumerate(zip(keys, ticks))
    ]


ROWS = generate_skewed_rows(1)
OTHERS = generate_skewed_rows(2)


def compute_expected_per_row(reference_fn, rows=ROWS):
    """For each row in ``ROWS``, apply ``reference_fn`` to its time and its key's (time, value) pairs in ``rows``."""
    return [
        (row_id, reference_fn(time, [(t, v) for _, k, t, v in rows if k == key]))
        for row_id, key, time, _ in ROWS
    ]


@pytest.fixture
def rows(any_scale):
    return create_df(any_scale, COLUMNS, ROWS)


@pytest.fixture
def others(any_scale):
    return create_df(any_scale, COLUMNS, OTHERS)


@pytest.fixture
def timeline(rows, others):
    return Timeline.of(["key"], rows, others)


def test_only_keys_above_skew_threshold_are_sliced(spark, strained):
    assert Timeline.of(["key"], create_df(spark, COLUMNS, ROWS)).hot is None
    assert Timeline.of(["key"], create_df(strained, COLUMNS, ROWS)).hot.count() == 2


def test_all_hot_keys_are_sliced_regardless_of_key_count(strained):
    rows = strained.range(21 * 10_500).selectExpr(
        "id % 10500 AS key", "timestamp_seconds(id) AS time", "1L AS value"
    )
    timeline = Timeline.of(["key"], rows)
    assert timeline.hot.count() == 10_500
    assert (
        timeline.running(rows, "time", {"value": F.sum})
        .filter("value != unix_seconds(time) div 10500 + 1")
        .isEmpty()
    )


def test_running_total_includes_ties(timeline, rows):
    expected = compute_expected_per_row(
        lambda row_time, series: sum(
            value for time, value in series if time <= row_time
        )
    )
    assert (
        collect_sorted_rows(
            timeline.running(rows, "time", {"value": F.sum}), "id", "value"
        )
        == expected
    )


def test_previous_is_strictly_earlier(timeline, rows):
    expected = compute_expected_per_row(
        lambda row_time, series: max(
            (pair for pair in series if pair[0] < row_time), default=[None] * 2
        )[1]
    )
    assert (
        collect_sorted_rows(
            timeline.previous(rows, "time", ["value"], "before"), "id", "before.value"
        )
        == expected
    )


def test_following_skips_rows_that_fail_the_condition(timeline, rows):
    expected = compute_expected_per_row(
        lambda row_time, series: min(
            (t for t, v in series if t > row_time and v > 5), default=None
        )
    )
    assert (
        collect_sorted_rows(
            timeline.following(rows, "time", "next", only=col("value") > 5),
            "id",
            "next",
        )
        == expected
    )


def test_as_of_returns_latest_state_at_or_before_timestamp(timeline, rows, others):
    expected = compute_expected_per_row(
        lambda row_time, series: max(
            (p for p in series if p[0] <= row_time), default=[None] * 2
        )[1],
        OTHERS,
    )
    assert (
        collect_sorted_rows(
            timeline.as_of(rows, "time", others, "time", ["value"], "state"),
            "id",
            "state.value",
        )
        == expected
    )


def test_total_before_excludes_ties(timeline, rows, others):
    expected = compute_expected_per_row(
        lambda row_time, series: sum(
            value for time, value in series if time < row_time
        ),
        OTHERS,
    )
    actual = timeline.total_before(rows.drop("value"), "time", others, "time", "value")
    assert collect_sorted_rows(actual, "id", "value") == expected


def test_count_covering_supports_multiple_trailing_windows(timeline, rows, others):
    duration = 7 * TICK
    spans = {
        "closed": with_trailing_spans(others, "time", duration, same_instant=True),
        "open": with_trailing_spans(others, "time", duration, same_instant=False),
    }
    actual = timeline.count_covering(rows, "time", spans).select(
        "id", array("closed", "open")
    )

    def count_in_windows(row_time, series):
        return [
            sum(row_time - duration <= time <= end for time, _ in series)
            for end in (row_time, row_time - TICK)
        ]

    assert collect_sorted_rows(actual) == compute_expected_per_row(
        count_in_windows, OTHERS
    )


def test_scd2_creates_version_for_every_change_including_nulls_and_reverts(spark):
    values = [1, 1, None, None, 1]
    states = create_df(
        spark,
        COLUMNS,
        [(0, "k", START + i * TICK, value) for i, value in enumerate(values)],
    )
    timeline = Timeline.of(["key"], states)
    history = number_versions(
        build_scd2_versions(states, timeline, "time", ["value"]), timeline
    )
    assert collect_sorted_rows(
        history, "version_no", "value", "effective_date", "end_date", "is_current"
    ) == [
        (1, 1, START, START + 2 * TICK, False),
        (2, None, START + 2 * TICK, START + 4 * TICK, False),
        (3, 1, START + 4 * TICK, None, True),
    ]


def test_lookup_as_of_keeps_all_rows_and_returns_null_outside_validity_intervals(
    any_scale,
):
    schema = "key string, effective_date timestamp, end_date timestamp, label int"
    versions = [
        ("hot", START + tick * TICK, START + (tick + 1) * TICK, tick)
        for tick in range(4, 50, 2)
    ]
    input_rows = [*ROWS, (300, "hot", None, 0), (301, None, START, 0)]
    history = create_df(any_scale, schema, versions)
    actual = lookup_as_of(
        create_df(any_scale, COLUMNS, input_rows), "time", history, ["key"], ["label"]
    )
    labels = {(key, start): label for key, start, _, label in versions}
    assert collect_sorted_rows(actual, "id", "label") == [
        (row_id, labels.get((key, time))) for row_id, key, time, _ in input_rows
    ]
