"""Tests for table anonymization using synthetic customers. Erasure across all layers is covered in ``test_cli``."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.building import at, create_df, raw
from tests.comparing import collect_sorted_rows
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.plans.jobs import run_jobs
from tillhouse.plans.run import Run
from tillhouse.privacy.erasure import anonymize, erase_all_layers
from tillhouse.privacy.personal import REDACTED, PersonalDataSpec
from tillhouse.privacy.queries import privacy_erasure
from tillhouse.storage.layout import months
from tillhouse.storage.scratch import CHECKPOINT_DIR_KEY
from tillhouse.storage.table import Table

JANUARY = at("2025-01-05")
MARCH = at("2025-03-05")


def test_anonymize_removes_only_pii_and_purges_old_copies(any_scale, tmp_path):
    table = Table(any_scale, str(tmp_path), (months("time"),))
    unaffected_rows = [("c", 2, JANUARY, "Budi", "n"), ("d", None, MARCH, "Dewi", "n")]
    initial_rows = [
        ("a", 1, JANUARY, "Ana", "n"),
        ("b", 1, JANUARY, None, None),
        *unaffected_rows,
    ]
    table.append(
        create_df(
            any_scale,
            "_id string, user_id int, time timestamp, name string, note string",
            initial_rows,
        )
    )
    march_files = {file for file in table.read().inputFiles() if "2025-03-01" in file}

    pii_spec = PersonalDataSpec(
        "buyers", "account", "user_id", redacted=("name",), nulled=("note",)
    )
    assert (
        anonymize(table, pii_spec, create_df(any_scale, "account string", [("1",)]))
        == []
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, JANUARY, REDACTED, None),
        ("b", 1, JANUARY, REDACTED, None),
        *unaffected_rows,
    ]
    assert march_files and march_files < set(table.read().inputFiles())
    names_on_disk = [
        pq.ParquetFile(path).read()["name"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(sum(names_on_disk, [])) == ["Budi", "Dewi", REDACTED, REDACTED]


def test_erasure_cleans_up_its_checkpoints(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert not privacy_erasure(spark, small_dir).isEmpty()
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before


def test_records_arriving_after_erasure_are_redacted_and_keep_master_id(spark, lake):
    def load_batch(run_id, timestamp, **user_fields):
        account = {"user_id": 1, "extracted_at": timestamp}
        document = {
            "doc_id": f"d{run_id}",
            "mp_order_id": f"M{run_id}",
            "order_time": timestamp,
            "inserted_at": timestamp,
        }
        source_rows = {
            "user_extracts": account | user_fields,
            "order_extracts": account
            | {
                "order_id": run_id,
                "created_at": timestamp,
                "shipping_address": "1 Main Road",
            },
            "marketplace_orders": document
            | {"user_email": " ANA@mail.example", "shipping_address": "1 Main Road"},
        }
        run = Run(run_id, lambda name: raw(spark, name, source_rows[name]), source_rows)
        run_jobs(lake, run, ["silver.orders", "gold.dim_users"])

    load_batch(1, JANUARY, name="Ana", email="ana@mail.example")
    load_batch(2, at("2025-02-05"), name="Ani")
    erase_all_layers(
        lake,
        raw(
            spark,
            "privacy_requests",
            {"request_id": 1, "user_id": 1, "request_type": "erasure"},
        ),
    )
    versions = collect_sorted_rows(
        lake["gold.dim_users"].read(), MASTER_ID_COLUMN, "user_key", "name"
    )
    load_batch(3, MARCH)
    assert (
        collect_sorted_rows(
            lake["gold.dim_users"].read(), MASTER_ID_COLUMN, "user_key", "name"
        )
        == versions
    )
    assert [name for *_, name in versions] == [REDACTED] * 2
    orders = collect_sorted_rows(
        lake["silver.orders"].read(),
        MASTER_ID_COLUMN,
        "shipping_address",
        "raw_payload",
    )
    assert orders == [(versions[0][0], REDACTED, None)] * 6
