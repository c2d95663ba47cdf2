"""End-to-end CLI tests, including erasure and export. Both customers are synthetic test data."""

from datetime import UTC, datetime
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import at, create_df, raw
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.odd_tables import write_tables
from tillhouse.cli import find_queries, main
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.plans.jobs import JOBS
from tillhouse.plans.live import STREAM_JOBS
from tillhouse.privacy.export import read_export
from tillhouse.storage.catalog import publish
from tillhouse.storage.lakehouse import Lakehouse

NOON = at("2025-01-05 12:00")
# Every PII value of the customer requesting erasure contains one of these markers.
PII_MARKERS = ("forgotten", "1111111")


def build_customer_rows(user_id, tag):
    name = f'{tag}, "Jr"'
    email = f"{tag}@mail.example"
    phone = f"0812{str(user_id) * 7}"
    address = f"{tag} road"
    order = {
        "user_id": user_id,
        "source": "web",
        "shipping_address": address,
        "extracted_at": NOON,
    }
    document = {
        "user_email": email,
        "buyer_name": name,
        "buyer_phone": phone,
        "order_time": NOON,
        "inserted_at": NOON,
    }
    event = {
        "user_id": str(user_id),
        "event_timestamp": NOON,
        "kafka_partition": user_id,
        "ingestion_timestamp": NOON,
    }
    account = {
        "user_id": user_id,
        "name": name,
        "email": email,
        "phone_number": phone,
        "address": address,
    }
    return {
        "user_extracts": [account | {"extracted_at": NOON, "full_extract": True}],
        "order_extracts": [
            order
            | {"order_id": user_id, "created_at": NOON, "total_amount": Decimal(10)},
            order | {"order_id": -user_id},
        ],
        "marketplace_orders": [
            document
            | {
                "doc_id": f"d{user_id}",
                "mp_order_id": f"M{user_id}",
                "amount": Decimal(5),
            },
            document | {"doc_id": f"unnumbered{user_id}"},
        ],
        "bronze_events": [
            event
            | {
                "event_id": f"e{user_id}",
                "kafka_offset": 0,
                "metadata": f'{{"ip": "{tag}"}}',
            },
            event
            | {
                "event_id": f"cut{user_id}",
                "kafka_offset": 1,
                "metadata": f'{{"ip": "{tag}',
            },
        ],
    }


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a lakehouse with two customers, and the CLI arguments for its root and source data directory."""
    to_erase = build_customer_rows(1, "forgotten")
    to_retain = build_customer_rows(2, "remembered")
    requests = [
        {
            "request_id": request_id,
            "user_id": user_id,
            "request_type": kind,
            "requested_at": NOON,
        }
        for request_id, (user_id, kind) in enumerate(
            [(1, "erasure"), (1, "erasure"), (9, "erasure"), (2, "access")]
        )
    ]
    tables = {name: to_erase[name] + to_retain[name] for name in to_erase} | {
        "privacy_requests": requests
    }
    root = str(tmp_path_factory.mktemp("lake"))
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), tables)
    cli_args = ["--lake", root, "--data", data_dir]
    main(
        [
            "run",
            *cli_args,
            "--run-id",
            "1",
            "--run-date",
            "2025-01-05",
            "--weights",
            "2",
            "0",
            "0",
            "0",
        ]
    )
    return Lakehouse(spark, root), cli_args


def test_list_describes_every_job_and_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in entries] == [*JOBS, *STREAM_JOBS, *find_queries()]


def test_query_saves_its_result(spark, tmp_path, small_dir):
    main(
        [
            "query",
            "orders_latest",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "orders_latest", small_dir
    )


def test_run_ingests_from_jdbc_and_document_export(spark, tmp_path, lake):
    # Derby ships with Spark and runs inside the test's own JVM.
    url = "jdbc:derby:memory:operational;create=true"
    create_df(
        spark, "user_id int, email string, tier int", [(1, "ana@mail.example", 3)]
    ).write.jdbc(url, "users")
    orders_df = create_df(
        spark,
        "order_id int, user_id int, source string, created_at timestamp",
        [(5, 1, "pos", NOON)],
    )
    orders_df.write.jdbc(url, "orders")
    schema = "_id string, mp_order_id string, user_email string, order_time timestamp, amount double"
    create_df(
        spark, schema, [("d1", "M1", "Ana@mail.example", NOON, 2.5)]
    ).write.parquet(f"{tmp_path}/sales.parquet")

    run_args = ["run", "--lake", lake.folder.root, "--run-id", "1"]
    jdbc_args = [
        "--jdbc",
        f"url={url}",
        "--named",
        "user_extracts=users",
        "--named",
        "order_extracts=orders",
    ]
    main([*run_args, *jdbc_args, "bronze.user_extracts"])
    main(
        [
            *run_args,
            *jdbc_args,
            "--incremental",
            "order_extracts=created_at",
            "bronze.order_extracts",
        ]
    )
    main(
        [
            *run_args,
            "--data",
            str(tmp_path),
            "--named",
            "marketplace_orders=sales",
            "bronze.marketplace_orders",
        ]
    )
    main([*run_args, "silver.orders"])

    assert collect_sorted_rows(
        lake["bronze.user_extracts"].read(), "tier", "address", "full_extract"
    ) == [(3, None, True)]
    master_id = sha256(b"email:ana@mail.example").hexdigest()
    stored_rows = collect_sorted_rows(
        lake["silver.orders"].read(), "order_id", MASTER_ID_COLUMN, "total_amount"
    )
    assert stored_rows == [
        ("5", master_id, None),
        ("mp:M1", master_id, Decimal("2.50")),
    ]


def test_land_stream_and_compact(spark, tmp_path, lake):
    (tmp_path / "landing").mkdir()
    for user_id in (1, 2):
        (tmp_path / "landing" / f"{user_id}.csv").write_text(f"user_id\n{user_id}\n")
    raw(spark, "order_extracts", {"order_id": 5, "extracted_at": NOON}).write.parquet(
        f"{tmp_path}/new/order_extracts"
    )
    common_args = ["--lake", lake.folder.root, "--once", "--checkpoint"]
    main(
        [
            "land",
            "users",
            "--folder",
            f"{tmp_path}/landing",
            *common_args,
            f"{tmp_path}/files",
        ]
    )
    main(
        [
            "stream",
            "silver.order_states",
            "--arrivals",
            f"{tmp_path}/new",
            *common_args,
            f"{tmp_path}/orders",
        ]
    )
    main(
        [
            "compact",
            "bronze.users_files",
            "--lake",
            lake.folder.root,
            "--cluster-by",
            "user_id",
        ]
    )
    users_df = lake["bronze.users_files"].read()
    assert (
        collect_sorted_rows(users_df, "user_id") == [(1,), (2,)]
        and len(users_df.inputFiles()) == 1
    )
    assert collect_sorted_rows(lake["silver.order_states"].read(), "order_id") == [(5,)]


def test_publish_writes_to_configured_sink(spark, tmp_path):
    message = {
        "topic": "events",
        "payload": '{"event_id": "e1", "timestamp": "2025-01-05T12:00:00"}',
    }
    raw(spark, "topic_messages", message).write.parquet(
        f"{tmp_path}/new/topic_messages"
    )
    stream_args = ["--once", "--checkpoint", f"{tmp_path}/progress"]
    main(
        [
            "publish",
            "parquet",
            "--option",
            f"path={tmp_path}/topic",
            "--arrivals",
            f"{tmp_path}/new",
            *stream_args,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/topic"), "key") == [
        ("e1",)
    ]


def test_run_writes_all_tables_and_setup_registers_them_in_catalog(spark, shop):
    lake, _ = shop
    assert set(JOBS) <= set(lake.table_names())
    main(["setup", "--lake", lake.folder.root, "--prefix", "shop_"])
    scores_df = spark.sql(
        "SELECT string(run_date), risk_score FROM shop_gold.user_risk_scores"
    )
    assert collect_sorted_rows(scores_df) == [("2025-01-05", 4.0)] * 2


def test_json_and_csv_exports_match_and_contain_only_subject_rows(
    spark, tmp_path, shop
):
    lake, cli_args = shop
    [(subject_id,)] = collect_sorted_rows(
        lake["silver.identity_graph"].read().filter("identifier_value = '2'"),
        MASTER_ID_COLUMN,
    )
    exports = []
    for file_format in ("json", "csv"):
        main(
            [
                "export",
                *cli_args,
                "--output",
                str(tmp_path / file_format),
                "--output-format",
                file_format,
            ]
        )
        assert [path.name for path in (tmp_path / file_format).glob("*=*")] == [
            f"{MASTER_ID_COLUMN}={subject_id}"
        ]
        exports.append(
            read_export(spark, str(tmp_path / file_format), file_format, subject_id)
        )
    assert_same_rows(*exports)
    counts = {
        "gold_dim_users": 1,
        "gold_fact_events": 2,
        "silver_identity_resolution": 3,
        "silver_unified_orders": 2,
    }
    assert dict(collect_sorted_rows(exports[0].groupBy("table_name").count())) == counts


def test_export_supports_time_travel(spark, tmp_path, shop):
    lake, cli_args = shop
    events_table = lake["gold.fact_events"]
    as_of = datetime.now(UTC)
    original_df = events_table.read()
    events_table.overwrite(original_df.limit(0))
    main(
        [
            "export",
            *cli_args,
            "--output",
            str(tmp_path / "then"),
            "--as-of",
            as_of.isoformat(),
        ]
    )
    events_table.overwrite(original_df)
    assert (
        read_export(spark, str(tmp_path / "then"))
        .filter("table_name = 'gold_fact_events'")
        .count()
        == 2
    )


def find_files_with_pii(lake, excluded_dirs):
    files = [
        path
        for path in Path(lake.folder.root).glob("*/*/data/**/*.parquet")
        if path.parent not in excluded_dirs
    ]
    contents = {path: str(pq.ParquetFile(path).read().to_pylist()) for path in files}
    return [
        path
        for path, text in contents.items()
        if any(marker in text for marker in PII_MARKERS)
    ]


def test_erasure_leaves_pii_only_in_reported_dirs_and_persists_across_loads(
    spark, capsys, shop
):
    lake, cli_args = shop
    fact_orders_df = lake["gold.fact_orders"].read()
    qualified_name = publish(lake, "gold.dim_users", "shop_")
    assert spark.table(qualified_name).filter("email = 'REDACTED'").isEmpty()
    capsys.readouterr()
    main(["erase", *cli_args])
    superseded_dirs = {Path(line) for line in capsys.readouterr().out.splitlines()}

    assert find_files_with_pii(lake, superseded_dirs) == []
    assert collect_sorted_rows(
        spark.table(qualified_name), "email"
    ) == collect_sorted_rows(lake["gold.dim_users"].read(), "email")
    assert collect_sorted_rows(lake["gold.dim_users"].read(), "email") == [
        ("REDACTED",),
        ("remembered@mail.example",),
    ]
    assert_same_rows(lake["gold.fact_orders"].read(), fact_orders_df)
    expected_audit_rows = [(0, "applied"), (1, "repeat"), (2, "unknown_subject")]
    assert (
        collect_sorted_rows(lake["audit.erasures"].read(), "request_id", "status")
        == expected_audit_rows
    )

    dirs_after_erasure = {name: lake[name].head.folders for name in JOBS}
    main(["erase", *cli_args])
    assert {name: lake[name].head.folders for name in JOBS} == dirs_after_erasure
    assert (
        collect_sorted_rows(lake["audit.erasures"].read(), "request_id", "status")
        == expected_audit_rows
    )

    expected_dfs = {
        name: lake[name].read()
        for name in ("silver.users_cleansed", "gold.dim_users", "gold.fact_orders")
    }
    main(["run", *cli_args, "--run-id", "2"])
    assert find_files_with_pii(lake, superseded_dirs) == []
    for name, expected_df in expected_dfs.items():
        assert_same_rows(lake[name].read(), expected_df)
