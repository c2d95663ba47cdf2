"""Fuzzy matching on name and address, the weakest identity signal.

Texts are deduplicated before comparison, and the matches are then joined back to their accounts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    lower,
    struct,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.operators.blocking import pairs_within_groups
from tillhouse.operators.components import star_edges
from tillhouse.operators.edit_join import edit_distance_join
from tillhouse.operators.joins import lookup
from tillhouse.operators.minhash import find_similar_texts
from tillhouse.storage.scratch import materialize

MAX_EDIT_DISTANCES = {"name": 2, "address": 3}
SIMILARITY_THRESHOLD = 0.7


def find_fuzzy_pairs(
    accounts: DataFrame, max_distances: Mapping[str, int] = MAX_EDIT_DISTANCES
) -> DataFrame:
    """Return all account pairs whose name and address edit distances are within ``max_distances``."""
    account_texts = _materialize_account_texts(accounts, _fuzzy_match_key())
    matches = edit_distance_join(
        account_texts.select("text.*").distinct(), None, max_distances
    )
    return _build_account_pairs(
        account_texts,
        matches,
        {f"{column}_distance": lit(0) for column in max_distances},
    )


def find_similar_pairs(
    accounts: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return account pairs whose name and address trigram similarity is at least ``threshold``. May miss a few."""
    account_texts = _materialize_account_texts(
        accounts, lower(concat_ws(" ", "name", "address"))
    )
    matches = find_similar_texts(account_texts.select("text").distinct(), threshold)
    return _build_account_pairs(account_texts, matches, {"similarity": lit(1.0)})


def build_fuzzy_match_edges(
    accounts: DataFrame, max_distances: Mapping[str, int] = MAX_EDIT_DISTANCES
) -> DataFrame:
    """Build edges with the same connectivity as ``find_fuzzy_pairs``, without enumerating all exact-match pairs."""
    account_texts = _materialize_account_texts(accounts, _fuzzy_match_key())
    representatives = account_texts.groupBy("text").agg(
        F.min("user_id").alias("user_id")
    )
    matches = _map_texts_to_accounts(
        edit_distance_join(representatives.select("text.*"), None, max_distances),
        representatives,
    )
    return star_edges(account_texts, ["text"], "user_id").union(
        matches.select("left", "right")
    )


def link_buyers(
    buyers: DataFrame,
    accounts: DataFrame,
    graph: DataFrame,
    max_distances: Mapping[str, int] = MAX_EDIT_DISTANCES,
) -> DataFrame:
    """Find the closest fuzzy-matched account, if any, for each buyer record not linked to one by an identifier."""
    masters_with_account = (
        graph.filter(col("identifier_type") == "user_id")
        .select(MASTER_ID_COLUMN)
        .distinct()
    )
    unmatched_buyers = lookup(
        assign_master_ids(buyers, graph),
        masters_with_account,
        MASTER_ID_COLUMN,
        "left_anti",
    )
    linked_buyers = assign_master_ids(
        find_closest_accounts(unmatched_buyers, accounts, max_distances), graph
    )
    return linked_buyers.select(
        "doc_id", "candidate_count", "user_id", MASTER_ID_COLUMN, "total_distance"
    )


def find_closest_accounts(
    buyers: DataFrame,
    accounts: DataFrame,
    max_distances: Mapping[str, int] = MAX_EDIT_DISTANCES,
) -> DataFrame:
    """Return each buyer record's number of candidate accounts and the one with the lowest total edit distance."""
    buyer_keys = materialize(
        buyers.select(
            col("record_id").alias("doc_id"), _fuzzy_match_key().alias("left")
        )
    )
    account_keys = materialize(
        accounts.groupBy(_fuzzy_match_key().alias("right")).agg(
            F.min("user_id").alias("user_id"), count("*").alias("size")
        )
    )

    matches = edit_distance_join(
        buyer_keys.select("left.*").distinct(),
        account_keys.select("right.*"),
        max_distances,
    )
    total_distance = sum(col(f"{column}_distance") for column in max_distances).alias(
        "total_distance"
    )
    best_matches = (
        lookup(matches, account_keys, "right", "inner")
        .groupBy("left")
        .agg(
            F.sum("size").alias("candidates"),
            F.min(struct(total_distance, "user_id")).alias("best"),
        )
    )
    linked_buyers = lookup(buyer_keys, best_matches, "left")
    return linked_buyers.select(
        "doc_id", coalesce_zero("candidates").alias("candidate_count"), "best.*"
    )


def _fuzzy_match_key() -> Column:
    return struct(lower("name").alias("name"), lower("address").alias("address"))


def _materialize_account_texts(accounts: DataFrame, text: Column) -> DataFrame:
    return materialize(
        accounts.dropna(subset=["name", "address"]).select(
            "user_id", text.alias("text")
        )
    )


def _map_texts_to_accounts(matches: DataFrame, account_texts: DataFrame) -> DataFrame:
    """Replace the ``left`` and ``right`` texts with the user ids of the corresponding accounts."""
    for side in ("left", "right"):
        matches = (
            matches.join(account_texts.withColumnRenamed("text", side), side)
            .drop(side)
            .withColumnRenamed("user_id", side)
        )
    return matches


def _build_account_pairs(
    account_texts: DataFrame,
    matches: DataFrame,
    exact_match_scores: Mapping[str, Column],
) -> DataFrame:
    exact_pairs = pairs_within_groups(account_texts, "text", "user_id").withColumns(
        dict(exact_match_scores)
    )
    return exact_pairs.unionByName(
        _map_texts_to_accounts(matches, account_texts)
    ).select(
        least("left", "right").alias("user_id_a"),
        greatest("left", "right").alias("user_id_b"),
        *exact_match_scores,
    )
