"""Tests for connected components, similarity joins, surrogate keys and schema evolution. Names and addresses are synthetic."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.types import StructType

from tests.brute_force import edit_distance, brute_force_components, trigram_similarity
from tests.building import create_df
from tests.comparing import collect_sorted_rows
from tillhouse.limits import BROADCAST_BYTES, MAX_EDGES_IN_MEMORY
from tillhouse.operators.blocking import pairs_within_groups
from tillhouse.operators.components import connected_components
from tillhouse.operators.edit_join import edit_distance_join
from tillhouse.operators.evolution import SchemaConflictError, evolve_schema
from tillhouse.operators.minhash import find_similar_texts
from tillhouse.operators.ranking import latest_by_key
from tillhouse.operators.surrogates import assign_surrogate_keys


def generate_misspellings(words, count, seed=0):
    """Return ``count`` distinct strings, each made by applying up to three edits at random positions to one of ``words``."""
    rng, texts = random.Random(seed), set()
    while len(texts) < count:
        text = rng.choice(words)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🙂"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def test_connected_components_handles_long_chain_star_and_isolated_pairs(any_scale):
    nodes = random.Random(0).sample(range(1000), 400)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], leaf) for leaf in nodes[151:300]),
        *zip(nodes[300:], nodes[350:]),
    ]
    ignored_edges = [(2000, 2000), (2001, None), *(edge[::-1] for edge in edges[:20])]
    labels_df = connected_components(
        create_df(any_scale, "a int, b int", edges + ignored_edges)
    )
    assert collect_sorted_rows(labels_df) == sorted(
        brute_force_components(edges).items()
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(2**20, True), (100, False)])
def test_labels_from_later_iterations_are_broadcast_only_within_size_limit(
    spark, capsys, limit, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set(MAX_EDGES_IN_MEMORY.name, 30)
    session.conf.set(BROADCAST_BYTES.name, limit)
    nodes = [f"node {node_id}" for node_id in random.Random(1).sample(range(1000), 80)]
    edges = [*pairwise(nodes[:40]), *pairwise(nodes[40:])]
    labels_df = connected_components(create_df(session, "a string, b string", edges))
    labels_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert collect_sorted_rows(labels_df) == sorted(
        brute_force_components(edges).items()
    )


def test_edit_distance_join_finds_all_pairs_regardless_of_edit_position(any_scale):
    words = ["", "ab", "tea", "aaaaaaaa", "red kettle", "red kettle deluxe 2000"]
    left = generate_misspellings(words, 80, seed=1)
    right = generate_misspellings(words, 80, seed=2)
    input_dfs = (
        create_df(any_scale, "name string", [(text,) for text in [*texts, None]])
        for texts in (left, right)
    )
    actual = collect_sorted_rows(
        edit_distance_join(*input_dfs, {"name": 2}).selectExpr(
            "left.name AS a", "right.name AS b", "name_distance"
        )
    )
    assert actual == [
        (a, b, edit_distance(a, b))
        for a in left
        for b in right
        if edit_distance(a, b) <= 2
    ]


def test_edit_distance_self_join_on_two_columns_returns_each_pair_once(any_scale):
    people = list(
        zip(
            generate_misspellings(["ana wati", "budi"], 30) * 2,
            generate_misspellings(["jl. mawar 1", "x"], 60),
        )
    )
    pairs_df = edit_distance_join(
        create_df(any_scale, "name string, address string", people),
        None,
        {"name": 2, "address": 3},
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(sorted(people), 2)
        if edit_distance(a[0], b[0]) <= 2 and edit_distance(a[1], b[1]) <= 3
    ]
    assert expected
    assert collect_sorted_rows(
        pairs_df.selectExpr("left.address AS a", "right.address AS b")
    ) == sorted(expected)


def test_pairs_within_groups_returns_all_pairs_for_large_group(any_scale):
    items = [(i, "large" if i < 25 else f"g{i // 2}") for i in range(40)]
    pairs_df = pairs_within_groups(
        create_df(any_scale, "id int, label string", items), "label", "id"
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b)
        for (a, label_a), (b, label_b) in combinations(items, 2)
        if label_a == label_b
    ]


def test_find_similar_texts_returns_exact_scores_with_high_recall(any_scale):
    texts = generate_misspellings(
        [
            "ana wati jl. mawar no. 1, kota baru",
            "budi santoso gg. melati 17, desa lama",
            "x",
        ],
        60,
    )
    expected = {
        (a, b): trigram_similarity(a, b)
        for a, b in combinations(texts, 2)
        if trigram_similarity(a, b) >= 0.7
    }
    actual = collect_sorted_rows(
        find_similar_texts(
            create_df(any_scale, "text string", [(text,) for text in texts]), 0.7
        )
    )
    assert all(
        similarity == pytest.approx(expected[a, b]) for a, b, similarity in actual
    )
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected) > 50


def test_surrogate_key_collisions_are_resolved_and_existing_keys_preserved(spark):
    existing_df = assign_surrogate_keys(spark.range(40), ["id"], "key", bits=8)
    assigned_keys = dict(
        collect_sorted_rows(
            assign_surrogate_keys(
                spark.range(20, 70), ["id"], "key", existing_df, bits=8
            ),
            "id",
            "key",
        )
    )
    existing_keys = dict(collect_sorted_rows(existing_df, "id", "key"))
    assert all(
        assigned_keys[natural_key] == existing_keys[natural_key]
        for natural_key in range(20, 40)
    )
    assert len(set((existing_keys | assigned_keys).values())) == 70


def test_latest_by_key_returns_whole_row_and_treats_null_as_oldest(spark):
    records = [(1, 1, "old"), (1, 2, None), (1, None, "x"), (2, None, "y")]
    df = create_df(spark, "key int, stamp int, value string", records)
    assert collect_sorted_rows(latest_by_key(df, ["key"], ["stamp"])) == [
        (1, 2, None),
        (2, None, "y"),
    ]


def test_evolve_schema_adds_columns_and_widens_numeric_types(spark):
    existing = StructType.fromDDL("id int, price decimal(9,2)")
    incoming = StructType.fromDDL("note string, ID bigint, price decimal(5,2)")
    assert evolve_schema(existing, incoming) == StructType.fromDDL(
        "id bigint, price decimal(9,2), note string"
    )


@pytest.mark.parametrize(
    "incoming", ["price string", "price decimal(9,3)", "price double"]
)
def test_evolve_schema_rejects_incompatible_type_changes(spark, incoming):
    with pytest.raises(SchemaConflictError, match="price"):
        evolve_schema(
            StructType.fromDDL("price decimal(9,2)"), StructType.fromDDL(incoming)
        )
