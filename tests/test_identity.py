"""Tests for identity resolution. All emails and phone numbers are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import Row

from tests.brute_force import edit_distance, brute_force_components
from tests.building import at, create_df, raw
from tests.comparing import evaluate, collect_sorted_rows
from tillhouse.cleanse.customers import cleanse_account_records
from tillhouse.identity import queries
from tillhouse.identity.graph import MASTER_ID_COLUMN
from tillhouse.identity.trust import stitch_by_trust, build_trusted_graph
from tillhouse.identity.upkeep import (
    MERGE_LOG_SCHEMA,
    resolve_surviving_masters,
    repointed,
    update_graph,
)
from tillhouse.plans.queries import lakehouse_trusted_identity_run
from tillhouse.plans.views import Views
from tillhouse.sources.tables import read_table

SEEN_AT = at("2025-01-05")


@pytest.fixture
def add_records(spark, lake):
    """Add (loyalty ID, email, phone) records to the identity graph table and return each identifier's master ID."""

    def add(*records):
        schema = "loyalty_id string, email string, phone_number string, received_at timestamp"
        graph = lake["silver.identity_graph"]
        update_graph(
            graph,
            lake["silver.master_merges"],
            create_df(spark, schema, [(*record, SEEN_AT) for record in records]),
        )
        return dict(
            collect_sorted_rows(graph.read(), "identifier_value", MASTER_ID_COLUMN)
        )

    return add


def test_master_id_is_stable_after_adding_stronger_identifier_and_update_is_idempotent(
    lake, add_records
):
    initial_ids = add_records((None, "a@x", None))
    assert add_records(("L1", "a@x", "+1")) == dict.fromkeys(
        ["+1", "L1", "a@x"], initial_ids["a@x"]
    )
    version = lake["silver.identity_graph"].head.version
    add_records(("L1", "a@x", "+1"))
    assert lake["silver.identity_graph"].head.version == version


def test_merges_are_logged_and_resolved_transitively(spark, lake, add_records):
    initial_ids = add_records(
        ("L1", None, "+1"),
        (None, "b@x", "+2"),
        (None, "c@x", "+3"),
        (None, "d@x", None),
    )
    add_records((None, "b@x", "+3"))
    final_ids = add_records((None, "c@x", "+1"))
    assert final_ids == dict.fromkeys(initial_ids, initial_ids["L1"]) | {
        "d@x": initial_ids["d@x"]
    }

    merge_log = lake["silver.master_merges"].read()
    expected_merges = [
        (initial_ids["c@x"], initial_ids["b@x"], 2),
        (initial_ids["b@x"], initial_ids["L1"], 4),
    ]
    assert collect_sorted_rows(merge_log.drop("merged_at")) == sorted(expected_merges)
    orders = create_df(
        spark,
        f"order_id int, {MASTER_ID_COLUMN} string",
        enumerate([initial_ids["c@x"], initial_ids["d@x"], None]),
    )
    assert collect_sorted_rows(repointed(orders, merge_log)) == [(0, initial_ids["L1"])]


def test_reused_master_id_does_not_cause_infinite_loop(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a")]
    merge_log = create_df(
        spark,
        MERGE_LOG_SCHEMA,
        [(*edge, 1, at(f"2025-01-0{day}")) for day, edge in enumerate(edges, 1)],
    )
    assert collect_sorted_rows(resolve_surviving_masters(merge_log)) == [
        ("a", "a"),
        ("b", "a"),
        ("c", "a"),
    ]


def test_shared_phone_does_not_merge_distinct_loyalty_customers(spark):
    accounts = [
        {
            "user_id": 1,
            "loyalty_id": "L1",
            "phone_number": "081200000001",
            "email": "a@x",
        },
        {"user_id": 2, "loyalty_id": "L2", "phone_number": "081200000001"},
        {"user_id": 3, "email": "A@x"},
        {"user_id": 4},
    ]
    users = raw(
        spark,
        "user_extracts",
        *(account | {"extracted_at": SEEN_AT} for account in accounts),
    )
    expected = [
        (1, 1, 2, 2, True),
        (2, 2, 1, None, True),
        (3, 1, 2, 2, True),
        (4, 4, 1, None, False),
    ]
    assert (
        collect_sorted_rows(stitch_by_trust(cleanse_account_records(users))) == expected
    )


def generate_links_by_level(records):
    for column in ("loyalty_id", "email", "phone_number"):
        user_identifiers = {
            (record.user_id, record[column])
            for record in records
            if record[column] is not None
        }
        yield [
            (a, b)
            for (a, value_a), (b, value_b) in combinations(user_identifiers, 2)
            if value_a == value_b
        ]
    latest_by_user = {
        record.user_id: record
        for record in sorted(records, key=lambda record: record.received_at)
    }
    yield [
        (a.user_id, b.user_id)
        for a, b in combinations(
            [
                record
                for record in latest_by_user.values()
                if record.name and record.address
            ],
            2,
        )
        if edit_distance(a.name.lower(), b.name.lower()) <= 2
        and edit_distance(a.address.lower(), b.address.lower()) <= 3
    ]


def brute_force_stitch(records):
    group_ids = {record.user_id: record.user_id for record in records}
    loyalty_users = {record.user_id for record in records if record.loyalty_id}
    weakest_levels, blocked_users = {}, set()
    for level, links in enumerate(generate_links_by_level(records), 1):
        component_by_group = brute_force_components(
            (group_ids[a], group_ids[b])
            for a, b in links
            if group_ids[a] != group_ids[b]
        )
        users_by_component = defaultdict(set)
        for user in group_ids:
            users_by_component[component_by_group.get(group_ids[user])].add(user)
        for component, users in users_by_component.items():
            if component is None:
                continue
            if (
                level == 1
                or len({group_ids[user] for user in users & loyalty_users}) <= 1
            ):
                group_ids |= dict.fromkeys(users, component)
                weakest_levels |= dict.fromkeys(users, level)
            else:
                blocked_users |= users
    group_sizes = Counter(group_ids.values())
    return [
        (
            user,
            group_ids[user],
            group_sizes[group_ids[user]],
            weakest_levels.get(user),
            user in blocked_users,
        )
        for user in sorted(group_ids)
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_trust_stitch_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    records = cleanse_account_records(
        read_table(spark, data_dir, "user_extracts")
    ).collect()
    assert collect_sorted_rows(
        queries.identity_trust_stitch(spark, data_dir)
    ) == brute_force_stitch(records)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_similar_pairs_reach_ninety_percent_recall_and_include_all_exact_matches(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = {
        (a, b): score
        for a, b, score in zip(
            *evaluate("all_similar_pairs", data_dir).to_pydict().values()
        )
    }
    approx_rows = collect_sorted_rows(
        queries.identity_similar_pairs_approx(spark, data_dir)
    )
    approx = {(a, b): score for a, b, score in approx_rows}
    assert len(approx_rows) == len(approx) >= 0.9 * len(exact) > 0
    assert approx == pytest.approx({pair: exact[pair] for pair in approx})
    assert all(pair in approx for pair, score in exact.items() if score == 1)


def brute_force_customers(records, sharing_limit=5):
    """Map each resolved account and document to the (type, value) of its customer's canonical identifier."""
    identifier_columns = ("loyalty_id", "email", "phone_number")
    users_by_identifier = defaultdict(set)
    for record in (record for record in records if record.user_id is not None):
        for column in identifier_columns:
            users_by_identifier[column, record[column]].add(record.user_id)
    valid_identifiers = {
        key: users
        for key, users in users_by_identifier.items()
        if key[1] is not None and len(users) <= sharing_limit
    }
    ignored_identifiers = users_by_identifier.keys() - valid_identifiers.keys()
    records = [
        Row(
            **{
                column: None if (column, value) in ignored_identifiers else value
                for column, value in record.asDict().items()
            }
        )
        for record in sorted(records, key=lambda record: record.received_at)
    ]
    accounts = [record for record in records if record.user_id is not None]
    buyers = [record for record in records if record.user_id is None]
    group_ids = {
        user: canonical_id for user, canonical_id, *_ in brute_force_stitch(accounts)
    }
    latest_by_user = {record.user_id: record for record in accounts}
    fuzzy_candidates = [
        record for record in latest_by_user.values() if record.name and record.address
    ]

    def generate_candidates(buyer):
        yield valid_identifiers.get(("email", buyer.email))
        yield valid_identifiers.get(("phone_number", buyer.phone_number))
        same_email_buyers = [
            other for other in buyers if buyer.email and other.email == buyer.email
        ]
        yield [
            user
            for other in same_email_buyers
            for user in valid_identifiers.get(("phone_number", other.phone_number), [])
        ]
        distances = {
            account.user_id: [
                edit_distance(buyer[column].lower(), account[column].lower())
                for column in ("name", "address")
            ]
            for account in fuzzy_candidates
            if buyer.name and buyer.address
        }
        fuzzy_matches = sorted(
            (name_dist + address_dist, user)
            for user, (name_dist, address_dist) in distances.items()
            if name_dist <= 2 and address_dist <= 3
        )
        yield [user for _, user in fuzzy_matches[:1]]

    user_by_doc = {
        buyer.record_id: min(next(filter(None, generate_candidates(buyer)), [None]))
        for buyer in buyers
    }
    unmatched_buyers = (
        buyer for buyer in buyers if user_by_doc[buyer.record_id] is None
    )
    unmatched_contacts = [
        (buyer.record_id, {buyer.email, buyer.phone_number} - {None})
        for buyer in unmatched_buyers
    ]
    component_by_doc = brute_force_components(
        (a, b)
        for a, contacts_a in unmatched_contacts
        for b, contacts_b in unmatched_contacts
        if contacts_a & contacts_b
    )
    return (
        {
            ("user_id", str(user)): ("user_id", canonical_id)
            for user, canonical_id in group_ids.items()
        }
        | {
            ("doc_id", doc): ("user_id", group_ids[user])
            for doc, user in user_by_doc.items()
            if user is not None
        }
        | {
            ("doc_id", doc): ("doc_id", canonical_id)
            for doc, canonical_id in component_by_doc.items()
        }
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_trusted_graph_and_customer_dimension_match_brute_force(request, spark, tables):
    views = Views(spark, request.getfixturevalue(tables))
    expected = brute_force_customers(views.records.collect())
    graph, conflicts = (
        collect_sorted_rows(df) for df in build_trusted_graph(views.records)
    )
    master_ids = {
        (id_type, value): master_id
        for id_type, value, master_id, _ in graph
        if id_type in ("user_id", "doc_id")
    }
    assert master_ids == {
        key: sha256(f"{id_type}:{canonical_id}".encode()).hexdigest()
        for key, (id_type, canonical_id) in expected.items()
    }
    assert len({row[:2] for row in graph + conflicts}) == len(graph) + len(conflicts)

    account_counts = Counter(
        customer for (id_type, _), customer in expected.items() if id_type == "user_id"
    )
    expected_customers = {
        (
            f"{'doc:' * (id_type == 'doc_id')}{canonical_id}",
            account_counts[id_type, canonical_id],
        )
        for id_type, canonical_id in expected.values()
    }
    current_customers = lakehouse_trusted_identity_run(spark, views.data_dir).filter(
        "is_current"
    )
    assert collect_sorted_rows(
        current_customers, "customer_ref", "account_count"
    ) == sorted(expected_customers)
