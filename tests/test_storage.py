"""Tests for table storage: atomic writes, versioning, merges, compaction and the catalog."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, raise_error, when

from tests.building import at, create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillhouse.limits import MERGES_PER_COMPACTION
from tillhouse.storage.catalog import DECLARED_TABLES, create_layers, publish
from tillhouse.storage.compaction import compact, get_table_size_bytes
from tillhouse.storage.folder import Folder
from tillhouse.storage.layout import balanced, days, months, values
from tillhouse.storage.merge import merge_aggregates, insert_new, merge, when_newer
from tillhouse.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    intermediates,
    materialize,
    create_scratch_dir,
)
from tillhouse.storage.table import Table, WriteConflict

COLUMNS = "id int, time timestamp, value string"
JANUARY = at("2025-01-31 23:00")
FEBRUARY = at("2025-02-01")
MARCH = at("2025-03-05")
STORED_ROWS = [(1, JANUARY, "a"), (2, JANUARY, "b"), (3, FEBRUARY, "c"), (4, None, "d")]


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, COLUMNS, records)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), (months("time"),))
    table.append(rows(*STORED_ROWS))
    return table


def files(table, month):
    return set(table.read(partitions={f"time_month={month}"}).inputFiles())


def test_rows_are_partitioned_by_utc_month_with_null_partition(table):
    assert table.partitions == {
        "time_month=2025-01-01",
        "time_month=2025-02-01",
        "time_month=none",
    }
    assert (
        collect_sorted_rows(table.read(partitions={"time_month=2025-01-01"}))
        == STORED_ROWS[:2]
    )


def test_path_unsafe_partition_values_round_trip(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), (values("value"),))
    partition_values = [
        "a/b=c",
        "A",
        "a",
        "",
        None,
        "none",
        "..",
        "*",
        "é" * 300,
        "x" * 300,
    ]
    input_df = rows(*((0, None, value) for value in partition_values))
    table.append(input_df)
    assert_same_rows(table.read(), input_df)


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", when(col("id") == 3, raise_error("stopped")).otherwise("new")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_time_travel_by_version_and_timestamp(spark, table, rows):
    before_overwrite = datetime.now(UTC)
    table.overwrite(rows((9, MARCH, "z")))
    reopened = Table(spark, table.folder.root)
    assert collect_sorted_rows(reopened.read()) == [(9, MARCH, "z")]
    assert (
        collect_sorted_rows(reopened.read(reopened.version_at(before_overwrite)))
        == STORED_ROWS
    )
    with pytest.raises(LookupError):
        reopened.read(3)


def test_append_skips_batches_at_or_below_high_water_mark(table, rows):
    for batch_id in (0, 1, 1, 0):
        table.append(rows((5, MARCH, str(batch_id))), {"batch": batch_id})
    assert collect_sorted_rows(table.changes_since(1), "value") == [("0",), ("1",)]


def test_adding_column_and_widening_type_does_not_rewrite_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.append(create_df(spark, "id bigint, `new.column` string", [(2**40, "x")]))
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [
        *((*row, None) for row in STORED_ROWS),
        (2**40, None, None, "x"),
    ]


def test_write_rejects_mismatched_partition_layout(spark, table, rows):
    with pytest.raises(ValueError, match="another layout"):
        merge(
            Table(spark, table.folder.root, (days("time"),)),
            rows((1, MARCH, "moved")),
            ["id"],
        )


def test_reading_one_week_scans_seven_daily_partitions(spark, tmp_path, rows):
    daily_table = Table(spark, str(tmp_path), (days("time"),))
    daily_table.append(
        rows(
            (0, None, ""),
            *((day, at(f"2025-01-{day:02} 23:59"), "") for day in range(1, 20)),
        )
    )
    week_df = daily_table.read_days(date(2025, 1, 9), date(2025, 1, 15))
    assert collect_sorted_rows(week_df, "id") == [(day,) for day in range(9, 16)]
    assert len({Path(file).parent for file in week_df.inputFiles()}) == 7


def test_read_days_prunes_monthly_partitions(table):
    assert (
        collect_sorted_rows(table.read_days(date(2025, 1, 31), date(2025, 1, 31)))
        == STORED_ROWS[:2]
    )
    assert table.read_days(date(2025, 1, 2), date(2025, 1, 30)).isEmpty()
    assert set(table.read_days(date(2025, 2, 1)).inputFiles()) == files(
        table, "2025-02-01"
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_drop_history_deletes_only_folders_written_by_same_instance(spark, table, rows):
    reopened = Table(spark, table.folder.root, table.layout)
    reopened.overwrite(rows((8, MARCH, "own")))
    owned_folders = list(reopened.head.folders)
    reopened.overwrite(rows((9, MARCH, "kept")))
    leftover_folders = reopened.drop_history()
    assert len(leftover_folders) == 3 and all(
        Path(folder).exists() for folder in leftover_folders
    )
    assert not any(reopened.folder.exists(name) for name in owned_folders)
    assert collect_sorted_rows(reopened.read()) == [(9, MARCH, "kept")]
    with pytest.raises(LookupError):
        reopened.read(1)


def test_merge_moves_row_without_rewrite_and_compaction_skips_unaffected_partitions(
    table, rows
):
    files_before = set(table.read().inputFiles())
    february_files = files(table, "2025-02-01")
    merge(table, rows((1, MARCH, None), (3, FEBRUARY, "c"), (5, MARCH, "e")), ["id"])
    assert files_before < set(table.read().inputFiles())
    for _ in range(2):
        assert collect_sorted_rows(table.read()) == [
            (1, MARCH, None),
            *STORED_ROWS[1:],
            (5, MARCH, "e"),
        ]
        assert collect_sorted_rows(
            table.read(partitions={"time_month=2025-01-01"})
        ) == [STORED_ROWS[1]]
        assert collect_sorted_rows(table.changes_since(1), "id") == [(1,), (5,)]
        table.fold()
    assert (
        files_before.isdisjoint(files(table, "2025-01-01"))
        and files(table, "2025-02-01") == february_files
    )


def test_merge_threshold_triggers_compaction(spark, table):
    session = spark.newSession()
    session.conf.set(MERGES_PER_COMPACTION.name, 3)
    pending_merge_counts = []
    for value in "wxyz":
        merge(table, create_df(session, COLUMNS, [(1, JANUARY, value)]), ["id"])
        pending_merge_counts.append(table.unfolded_merges)
    assert pending_merge_counts == [1, 2, 0, 1]
    assert collect_sorted_rows(table.read()) == [(1, JANUARY, "z"), *STORED_ROWS[1:]]


def test_deleted_key_can_be_reinserted(spark, table, rows):
    merge(table, rows(), ["id"], scope=create_df(spark, "id int", [(1,), (2,)]))
    merge(table, rows((1, MARCH, "merged")), ["id"])
    insert_new(table, rows((2, MARCH, "inserted")), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (1, MARCH, "merged"),
        (2, MARCH, "inserted"),
        *STORED_ROWS[2:],
    ]


def test_noop_merge_does_not_create_version(table, rows):
    merge(table, rows(*STORED_ROWS), ["id"])
    assert table.head.version == 1


def test_merge_when_newer_ignores_older_and_equal_rows(table, rows):
    batch_df = rows(
        (1, JANUARY, "tie"),
        (2, None, "timeless"),
        (3, JANUARY, "older"),
        (4, JANUARY, "newer"),
    )
    merge(table, batch_df, ["id"], update=when_newer("time"))
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS[:3],
        (4, JANUARY, "newer"),
    ]


def test_merge_deletes_in_scope_rows_missing_from_batch(spark, table, rows):
    merge(
        table,
        rows(STORED_ROWS[0]),
        ["id"],
        scope=create_df(spark, "id int", [(1,), (3,)]),
    )
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (4,)]
    table.fold()
    assert "time_month=2025-02-01" not in table.partitions


def test_insert_new_does_not_update_existing_rows(table, rows):
    for _ in range(2):
        insert_new(table, rows((1, MARCH, "ignored"), (5, MARCH, "e")), ["id"])
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (5, MARCH, "e")]


def test_partial_aggregates_are_added_once_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), (days("time"),))
    for batch_id, timestamp in [
        (0, JANUARY),
        (1, FEBRUARY),
        (2, JANUARY),
        (2, JANUARY),
    ]:
        merge_aggregates(
            table,
            create_df(spark, "time timestamp, n bigint", [(timestamp, 5)]),
            {"n": F.sum},
            {"batch": batch_id},
        )
    assert collect_sorted_rows(table.read()) == [(JANUARY, 10), (FEBRUARY, 5)]


def test_compaction_preserves_rows_balances_files_and_clusters_by_both_columns(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    user_expr = (
        "if(id % 3 = 0, 'guest', nullif(string(pmod(hash(id), 500)), '7')) AS user"
    )
    table.append(
        spark.range(0, 20_000, numPartitions=48).selectExpr(
            user_expr, "pmod(hash(id, 1), 500) AS day"
        )
    )
    compact(
        table,
        ["user", "day"],
        get_table_size_bytes(table) // 32 + 1,
        bloom_filters=["user"],
    )
    assert_same_rows(table.read(), table.read(version=1))
    assert table.changes_since(1).isEmpty()

    min_max_predicates = [
        "min(user) <= '250' AND max(user) >= '250'",
        "min(day) <= 100 AND max(day) >= 100",
    ]
    file_stats_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(count("*"), *map(expr, min_max_predicates))
    )
    _, row_counts, user_in_range, day_in_range = zip(
        *collect_sorted_rows(file_stats_df)
    )
    assert len(row_counts) == 32 and max(row_counts) < 2 * min(row_counts)
    assert sum(user_in_range) <= 16 and sum(day_in_range) <= 16


def test_compacting_one_partition_leaves_others_unchanged(table, rows):
    table.append(rows((5, JANUARY, "e"), (6, FEBRUARY, "f")))
    february_files = files(table, "2025-02-01")
    compact(table, ["id"], partitions=["time_month=2025-01-01"])
    assert (
        len(files(table, "2025-01-01")) == 1
        and files(table, "2025-02-01") == february_files
    )


def test_rewrite_preserves_concurrent_append(spark, table, rows):
    def rebalance_with_concurrent_append(df):
        Table(spark, table.folder.root, table.layout).append(
            rows((5, JANUARY, "e")), {"batch": 7}
        )
        return balanced(df, table.layout)

    table.rewrite(table.partitions, rebalance_with_concurrent_append)
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (5, JANUARY, "e")]
    assert table.reached({"batch": 7})


def test_rewrite_preserves_concurrent_merge(spark, table, rows):
    def rebalance_with_concurrent_merge(df):
        merge(
            Table(spark, table.folder.root, table.layout),
            rows((1, JANUARY, "merged")),
            ["id"],
        )
        return balanced(df, table.layout)

    table.rewrite(table.partitions, rebalance_with_concurrent_merge)
    assert collect_sorted_rows(table.read()) == [
        (1, JANUARY, "merged"),
        *STORED_ROWS[1:],
    ]


def test_rewrite_raises_conflict_on_concurrent_rewrite_of_same_partition(
    spark, table, rows
):
    def rebalance_with_concurrent_rewrite(df):
        writer = Table(spark, table.folder.root, table.layout)
        merge(writer, rows((1, JANUARY, "merged")), ["id"])
        writer.fold()
        return balanced(df, table.layout)

    with pytest.raises(WriteConflict):
        table.rewrite(table.partitions, rebalance_with_concurrent_rewrite)
    assert collect_sorted_rows(table.read()) == [
        (1, JANUARY, "merged"),
        *STORED_ROWS[1:],
    ]


def test_catalog_reflects_published_commits_and_setup_is_idempotent(spark, lake):
    create_layers(lake, "storage_")
    assert all(spark.table(f"storage_{name}").isEmpty() for name in DECLARED_TABLES)
    schema = "order_id string, order_timestamp timestamp, note string"
    for note in ("first", "second"):
        lake["gold.fact_orders"].overwrite(
            create_df(spark, schema, [("1", JANUARY, note), ("2", MARCH, note)])
        )
        name = publish(lake, "gold.fact_orders", "storage_")
    create_layers(lake, "storage_")
    merge(
        lake["gold.fact_orders"],
        create_df(spark, schema, [("2", MARCH, "third")]),
        ["order_id"],
    )
    publish(lake, "gold.fact_orders", "storage_")
    march_df = spark.sql(
        f"SELECT order_id, note FROM {name} WHERE order_timestamp_month = '2025-03-01'"
    )
    assert collect_sorted_rows(march_df) == [("2", "third")]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 5
    )
    assert Path(create_scratch_dir(spark)).parent == checkpoint_dir


def test_job_cleans_up_only_its_own_checkpoints_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_df = materialize(spark.range(5))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    with pytest.raises(OSError, match="stopped"), intermediates():
        intermediate_df = materialize(existing_df.filter("id > 1"))
        raise OSError(f"stopped after {intermediate_df.count()} rows")
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before
        and existing_df.count() == 5
    )
