"""Small raw edge-case tables: nulls, duplicates, ties, boundary timestamps and skew (one key on a third of the rows).

All people, addresses, phone numbers and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import create_arrow_table, at
from tillhouse.sources.schemas import SCHEMAS, schema_of
from tillhouse.sources.tables import table_path

Rows = list[dict]

CUTOFFS = [at(day) for day in ("2025-01-01", "2025-01-15", "2025-02-01", "2025-02-10")]
# Match the window durations used by the jobs, so many timestamp pairs fall exactly on a window boundary.
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 1, 5, 10, 10, 40, 24 * 60, 168 * 60)
]

ACCOUNT_IDS = range(1, 61)
ORDER_IDS = range(1, 121)
STORE_IDS = ["S1", "S2", "S3", "S4", "s1", "S5"]
PRODUCT_IDS = ["P1", "P2", "P3", "P4", "P5", "P6", "p1", "P7"]
NAMES = [
    "Ana Wati",
    " ANA  wati\t",
    "Anna Wati",
    "Aná Wat",
    "Budi",
    "Bud",
    "Bu",
    "C",
    "Dewi Sari",
    "Dewi Sari",
    "",
]
ADDRESSES = [
    "Jl. Mawar 1",
    "JL. MAWAR  1",
    "Jl. Mawar 12",
    "Jln Mawar 1",
    'Gg. Melati 7,\nBlok "B"',
    "x",
    " ",
]
TITLES = [
    "Red Pot",
    " red  POT",
    "Red Pots",
    "Rod Pot",
    "ed Pt",
    "Tea",
    "Tee",
    "Café Mug 🙂",
    "cafe mug",
    "",
]
AMOUNTS = [
    Decimal(text)
    for text in ("10.00", "20.00", "0.00", "-10.00", "0.01", "999.99", "123456789.12")
]
METADATA = [
    '{"product_id": 7, "ip": "10.0.0.1", "quantity": "2"}',
    '{"product_id": "P1", "ip": null, "quantity": 2.0, "device": ["phone"]}',
    '{"quantity": 2147483648, "nested": {"ip": "10.0.0.2"}}',
    ' {"ip": "", "quantity": -2147483648} ',
    '{"ip": "10.0.0.3"} trailing',
    '{"ip": "10.0.',
    '[{"ip": "10.0.0.4"}]',
    "{}",
    "null",
    "",
]
VARIANTS = [
    '[{"sku": "A", "extra_price": 1.005, "options": {"Size": 42, "a.b": null, "gift": true}}, {"sku": 5}]',
    '[{"extra_price": "3", "options": {}}, {"sku": "B", "options": ["red"]}]',
    '[{"sku": "A"}, 1]',
    '{"sku": "A"}',
    '[{"sku": "A"',
    "[]",
]


class RandomValueGenerator(random.Random):
    """Generates random column values for the test tables."""

    def maybe(self, values: Sequence):
        return None if self.random() < 0.1 else self.choice(values)

    def skewed(self, values: Sequence):
        return values[0] if self.random() < 1 / 3 else self.maybe(values)

    def time(self) -> datetime:
        return (
            self.choice(CUTOFFS)
            - self.choice(TIME_OFFSETS)
            + timedelta(microseconds=self.choice((-1, 0, 0, 0, 1)))
        )

    def maybe_time(self) -> datetime | None:
        return self.maybe([self.time()])

    def owner(self, person_id: int) -> int:
        """Return the person's ID, or occasionally the next ID, to create chains of shared identifiers."""
        return person_id + (self.random() < 0.1)

    def email(self, person_id: int) -> str | None:
        formats = [
            "p{}@mail.example",
            " P{}@Mail.Example\t",
            "p{}@@mail.example",
            "p {}@mail.example",
            "-",
        ]
        return self.maybe([fmt.format(self.owner(person_id)) for fmt in formats])

    def phone(self, person_id: int) -> str | None:
        formats = ["081200000{:03}", "+62 812-0000-0{:03}", "0081200000{:03}", "{}", ""]
        return (
            "080000000000"
            if person_id % 8 == 0
            else self.maybe([fmt.format(self.owner(person_id)) for fmt in formats])
        )

    def with_copies(self, rows: Rows) -> Rows:
        return rows + self.choices(rows, k=len(rows) // 5)


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    rng = RandomValueGenerator(seed)
    return {
        "user_extracts": rng.with_copies(_generate_users(rng)),
        "order_extracts": rng.with_copies(_orders(rng)),
        "order_items": _generate_order_items(rng),
        "marketplace_orders": _generate_marketplace_documents(rng),
        "bronze_events": rng.with_copies(_generate_events(rng)),
        "topic_messages": _generate_messages(rng),
        "inventory_snapshots": rng.with_copies(_generate_stock_counts(rng)),
        "product_catalog": rng.with_copies(
            _generate_dimension_updates(rng, "product", PRODUCT_IDS[:-1], "category")
        ),
        "store_directory": rng.with_copies(
            _generate_dimension_updates(rng, "store", STORE_IDS[:-1], "city")
        ),
        "landing_files": _files(rng),
        "order_reviews": [
            {
                "order_id": order_id,
                "is_fraud": rng.maybe([True, False]),
                "reviewed_at": rng.maybe_time(),
            }
            for order_id in range(0, 130, 2)
        ],
        "privacy_requests": [
            {
                "request_id": request_id,
                "user_id": rng.skewed([*ACCOUNT_IDS, 999]),
                "request_type": rng.maybe(
                    ["erasure", " Erasure\n", "access", "ACCESS ", "opt_out"]
                ),
                "requested_at": rng.choice(CUTOFFS),
            }
            for request_id in range(24)
        ],
    }


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all raw tables to a folder as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(schema_of(name), tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def _generate_users(dice: RandomValueGenerator) -> Rows:
    rows = []
    for user_id in ACCOUNT_IDS:
        state = {}
        for extracted_at in sorted(
            {dice.time() for _ in range(80 if user_id == 1 else 3)}
        ):
            new_values = {
                "email": dice.email(user_id),
                "phone_number": dice.phone(user_id),
                "name": dice.maybe(NAMES),
                "loyalty_id": (
                    dice.maybe([f"L{dice.owner(user_id)}", f" l{user_id}", ""])
                    if user_id % 5 < 2
                    else None
                ),
                "address": dice.maybe(ADDRESSES),
                "created_date": dice.maybe_time(),
            }
            state = new_values | {
                name: value for name, value in state.items() if dice.random() < 0.7
            }
            timestamps = {
                "last_updated_at": dice.maybe([extracted_at, dice.time()]),
                "extracted_at": extracted_at,
            }
            rows.append(
                {"user_id": user_id, "full_extract": extracted_at in CUTOFFS}
                | state
                | timestamps
            )
    return rows


def _orders(dice: RandomValueGenerator) -> Rows:
    return [
        {
            "order_id": order_id,
            "user_id": dice.skewed([*ACCOUNT_IDS, 999]),
            "source": dice.maybe(
                ["web", " WEB", "pos", "Pos\t", "marketplace", "kiosk", ""]
            ),
            "created_at": dice.maybe_time(),
            "total_amount": dice.maybe(AMOUNTS),
            "store_id": dice.skewed(STORE_IDS),
            "shipping_address": dice.maybe(ADDRESSES),
            "device_type": dice.maybe(["phone"]),
            "last_updated_at": dice.maybe([extracted_at, dice.time()]),
            "extracted_at": extracted_at,
        }
        for order_id in ORDER_IDS
        for extracted_at in sorted({dice.time() for _ in range(dice.randint(1, 3))})
    ]


def _generate_order_items(dice: RandomValueGenerator) -> Rows:
    return [
        {
            "item_id": item_id,
            "order_id": dice.skewed([*ORDER_IDS, 999]),
            "product_id": dice.skewed(PRODUCT_IDS),
            "quantity": dice.maybe([1, 1, 2, 0, -1, 2**31 - 1]),
            "price": dice.maybe(AMOUNTS),
        }
        for item_id in range(-1, 300)
    ]


def _generate_marketplace_documents(dice: RandomValueGenerator) -> Rows:
    return [
        {
            "doc_id": str(doc_id),
            "mp_order_id": dice.skewed([f"M{order_id}" for order_id in range(60)]),
            "user_email": dice.email(person_id),
            "platform": dice.maybe(["pasar", " PASAR", "toko/ku", ""]),
            "product_name": dice.maybe(TITLES),
            "order_time": dice.maybe_time(),
            "amount": dice.maybe(AMOUNTS),
            "buyer_name": dice.maybe(NAMES),
            "buyer_phone": dice.phone(person_id + dice.choice((0, 0, 1))),
            "shipping_address": dice.maybe(ADDRESSES),
            "variants": dice.maybe(VARIANTS),
            "inserted_at": dice.time(),
        }
        for doc_id, person_id in enumerate(dice.choices(range(1, 90), k=90))
    ]


def _metadata(dice: RandomValueGenerator) -> str | None:
    valid_metadata = {
        "product_id": dice.skewed(PRODUCT_IDS),
        "ip": f"10.0.1.{dice.randrange(12)}",
        "quantity": 1,
    }
    return json.dumps(valid_metadata) if dice.random() < 0.7 else dice.maybe(METADATA)


def _generate_event(dice: RandomValueGenerator) -> dict:
    return {
        "event_id": dice.maybe([f"e{dice.randrange(1500)}"]),
        "user_id": dice.skewed([*map(str, ACCOUNT_IDS), "01", "anon-1", "999"]),
        "event_type": dice.maybe(
            [
                "view",
                " View_Product",
                "click",
                "add_to_cart",
                "ADD_TO_CART",
                "a/b=c",
                "",
            ]
        ),
    }


def _generate_events(dice: RandomValueGenerator) -> Rows:
    start_offsets = {0: 0, 1: 2**18 - 200, 2: 2**34 - 200}
    return [
        _generate_event(dice)
        | {
            "event_timestamp": dice.maybe_time(),
            "metadata": _metadata(dice),
            "ingestion_timestamp": dice.time(),
        }
        | {"kafka_partition": partition, "kafka_offset": start_offset + delta}
        for partition, start_offset in start_offsets.items()
        for delta in [*dice.sample(range(400), 300), 10**6]
    ]


def _generate_event_payload(dice: RandomValueGenerator) -> dict:
    times = [
        "2025-01-05T10:00:00",
        "2025-01-05T10:00:00.000001+07:00",
        "2025-01-05T23:30:00Z",
        "yesterday",
        5,
    ]
    payload = _generate_event(dice) | {
        "timestamp": dice.maybe(times),
        "metadata": dice.maybe([{"product_id": "P1"}, [1]]),
    }
    return payload | dice.choice([{}, {"user_id": 7}, {"unknown": 1}])


def _generate_order_change(dice: RandomValueGenerator) -> dict:
    key = {"order_id": dice.skewed([*range(110, 130), "7"])}
    row = {
        "user_id": dice.maybe([1, "x"]),
        "source": "web",
        "total_amount": dice.maybe(["1.50", "much"]),
    }
    row["created_at"] = dice.maybe(
        ["2025-01-31T23:59:59", "2025-02-01T00:00:00", "soon"]
    )
    return {
        "op": dice.maybe("cruddx"),
        "lsn": dice.maybe([*range(20), "3"]),
        "before": key,
        "after": key | row,
    }


def _generate_messages(dice: RandomValueGenerator) -> Rows:
    rows = []
    for topic, generate_payload in {
        "events": _generate_event_payload,
        "order_changes": _generate_order_change,
    }.items():
        for offset in range(120):
            text = json.dumps(generate_payload(dice))
            kafka_position = {
                "topic": topic,
                "kafka_partition": dice.randrange(2),
                "kafka_offset": offset,
            }
            payload = dice.maybe([text] * 8 + [text[:-5], text + text, f"[{text}]"])
            rows.append(
                kafka_position | {"payload": payload, "broker_timestamp": dice.time()}
            )
    return rows


def _generate_stock_counts(dice: RandomValueGenerator) -> Rows:
    return [
        {
            "store_id": dice.skewed(STORE_IDS),
            "product_id": dice.skewed(PRODUCT_IDS),
            "snapshot_time": dice.maybe_time(),
            "stock_qty": dice.maybe([0, 0, 0, 3, 10, 50, -1, 2**31 - 1]),
            "received_at": dice.choice(CUTOFFS) - dice.choice(TIME_OFFSETS[2:4]),
        }
        for _ in range(600)
    ]


def _generate_dimension_updates(
    dice: RandomValueGenerator, entity: str, ids: Sequence[str], group_col: str
) -> Rows:
    return [
        {
            f"{entity}_id": entity_id,
            f"{entity}_name": dice.maybe(TITLES),
            group_col: dice.maybe(["North", " North ", "north", "unknown", ""]),
            "updated_at": dice.maybe(CUTOFFS),
        }
        for entity_id in ids
        for _ in range(3)
    ]


def _files(dice: RandomValueGenerator) -> Rows:
    numbers = ["1", "2", "3", '"4"', "-5", "", "1.0", "99999999999999999999"]
    times = ["2025-01-05T10:00:00"] * 4 + ["", "2025-02-30T10:00:00", "2025-01-05"]
    texts = ["web", " Zoë ", '"a, ""b"""', '""', "", "+0812"]
    values = dict.fromkeys(["order_id", "user_id", "stock_qty"], numbers)
    values |= {
        "created_at": times,
        "snapshot_time": times,
        "total_amount": ["1", "1.5", "-1.25", "", "1.255", "1e3"],
    }
    headers = {
        "orders": [
            "order_id",
            "user_id",
            "source",
            "created_at",
            "total_amount",
            "device_type",
            "coupon_code",
        ],
        "users": ["user_id", "email", "phone_number", "name", "loyalty_id"],
        "inventory": ["store_id", "product_id", "snapshot_time", "stock_qty"],
    }

    def generate_csv(columns: list[str]) -> str:
        header = dice.sample(columns, len(columns) - dice.randrange(2))
        records = [
            [dice.choice(values.get(column, texts)) for column in header]
            for _ in range(dice.randrange(8))
        ]
        lines = [
            header,
            *(
                dice.choice([record] * 6 + [record[1:], [*record, ""], []])
                for record in records
            ),
        ]
        return dice.choice(["\n", "\r\n"]).join(
            ",".join(fields) for fields in lines
        ) + dice.choice(["", "\n"])

    def generate_events_json() -> str:
        text = json.dumps(
            [_generate_event_payload(dice) for _ in range(dice.randrange(4))], indent=1
        )
        return dice.choice([text] * 4 + [text[:-1], "", "[1]", "{}"])

    return [
        {
            "file_name": dice.choice(["{}", "_{} 100%", "a/{}+é"]).format(
                f"{feed}-{file_index}"
            ),
            "feed": feed,
            "delivered_at": dice.time(),
            "file_text": (
                generate_csv(headers[feed])
                if feed in headers
                else generate_events_json()
            ),
        }
        for feed in (*headers, "events")
        for file_index in range(16)
    ]
