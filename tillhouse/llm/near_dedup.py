"""Near-duplicate groups from banded HyperMinHash sketches, with every link confirmed on the full shingle sets.

1. Documents with the same set become one node, so a group of copies costs no more than one document.
2. Nodes that agree in a band of registers share a bucket. Each is compared with the bucket's leader only: by the
   sketches' estimate first, and then in full. That settles groups of near copies in linear time.
3. A bucket whose other members still lie in several groups may hide a link. Members with too many shingles of their
   own cannot have one, which clears the buckets that boilerplate fills. The rest are compared in tiles of bounded size,
   each of which returns only the links that join groups. No bucket is capped.

A pair with a similarity of 0.75 shares no band about once in 200,000 times, and one of 0.8 once in 20 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.documents import (
    KEY_TYPE,
    apply_dedup_decisions,
    select_keyed_texts,
    broadcast_keys_if_small,
)
from tillhouse.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_BYTES,
    REGISTER_TYPE,
    may_meet_threshold,
    build_sketches,
)
from tillhouse.llm.ragged import (
    lengths_to_offsets,
    changes,
    iter_chunks,
    from_binary,
    parent_row_indices,
    concat_ranges,
    row_sums,
    to_binary,
    to_lists,
)
from tillhouse.llm.words import hash_slices, split_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import among, lookup
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are linked: if their sets of shingles have a Jaccard similarity of ``percent`` or more.

    Below 75 percent, take fewer ``band_registers`` to keep the recall. ``tile_shingles`` bounds one side of a tile.
    """

    shingle_words: int = 5
    percent: int = 75
    band_registers: int = 4
    tile_shingles: int = 500_000

    def reached(self, common, size_a, size_b):
        """Whether sets of these sizes are linked if they share so many shingles; for arrays and columns alike."""
        return 100 * common >= self.percent * (size_a + size_b - common)


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents that are linked, directly or through others. The smallest ``doc_id`` names a group and stays.

    Words are the runs between ASCII white space, with A to Z in lower case; a text with fewer than a shingle's words
    has one shingle of them all. Returns per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, its
    ``key`` and ``n_rows``. Rows that repeat both id and text are one document of ``n_rows`` rows; rows that only share
    the id are separate documents. A null id is the smallest. A null or blank text has no shingle and no link, and long
    texts are compared whole. Other columns are ignored, and no rows give no rows.
    """
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, likeness))
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("key").alias("key"))
    )
    nodes = materialize(sets.withColumn("node", monotonically_increasing_id()))

    followers = materialize(_assign_lsh_buckets(nodes, likeness))
    groups = materialize(
        connected_components(_find_leader_edges(followers, nodes, texts, likeness))
    )
    more = _find_cross_component_edges(followers, groups, nodes, texts, likeness)
    groups = connected_components(groups.toDF("a", "b").union(more))

    grouped = materialize(
        _with_component(nodes.select("node", "digest", "key"), groups)
    )
    firsts = grouped.groupBy("component").agg(F.min("key").alias("first"))
    firsts = lookup(grouped, firsts, "component").select("digest", "first")
    documents = sketches.groupBy("key", "n_shingles", "digest").agg(
        count("*").alias("n_rows")
    )
    component_id = coalesce("first", "key")["doc_id"]
    return lookup(documents, firsts, "digest").select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("key.doc_id").eqNullSafe(component_id).alias("kept"),
        "key",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row, with all its columns, for each document that ``near_duplicates`` keeps."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, likeness))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and the bounds of each text's."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    firsts = concat_ranges(words.bounds[:-1], counts)
    hashes = hash_slices(
        words.hashes(),
        firsts,
        firsts + np.repeat(np.minimum(words.counts, width), counts),
    )
    bounds = lengths_to_offsets(counts)
    for of_one_text in np.split(hashes, bounds[1:-1]):
        of_one_text.sort()
    distinct = np.flatnonzero(changes(parent_row_indices(counts), hashes))
    return hashes[distinct], np.searchsorted(distinct, bounds)


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, bounds = compute_shingle_sets(
                chunk["text"], likeness.shingle_words
            )
            registers = to_binary(
                build_sketches(shingles, bounds).ravel(),
                np.arange(len(bounds)) * NUM_BUCKETS,
            )
            digests = [
                xxhash.xxh3_128_digest(one_set)
                for one_set in np.split(shingles, bounds[1:-1])
            ]
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": np.diff(bounds),
                    "digest": digests,
                    "registers": registers,
                }
            )

    return texts.mapInArrow(
        describe, f"key {KEY_TYPE}, n_shingles long, digest binary, registers binary"
    )


def _compute_node_shingles(
    wanted: DataFrame, nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """The ``shingles`` of each wanted ``node``. Keeping those of all documents would outweigh the corpus."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, bounds = compute_shingle_sets(
                chunk["text"], likeness.shingle_words
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "shingles": to_lists(shingles.view(np.int64), bounds),
                }
            )

    keys = broadcast_keys_if_small(
        among(nodes.select("node", "key"), wanted.select("node").distinct())
    )
    chosen = texts.join(keys, "key").select("node", "text").distinct()
    return materialize(chosen.mapInArrow(shingle, "node long, shingles array<long>"))


def _assign_lsh_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Each ``node`` with every ``bucket`` that it shares with a smaller one, and the smallest there as ``leader``."""
    size = likeness.band_registers * REGISTER_BYTES
    bands = nodes.withColumn(
        "band", explode(lit(list(range(NUM_BUCKETS // likeness.band_registers))))
    )
    bucket = xxhash64("band", substring("registers", col("band") * size + 1, size))
    members = bands.select(bucket.alias("bucket"), "node")
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n_members")
    )
    return lookup(members, leaders.filter("n_members > 1"), "bucket", "inner").filter(
        "node != leader"
    )


def _find_leader_edges(
    followers: DataFrame, nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = (_decode_registers(batch[f"registers_{end}"]) for end in "ab")
            sizes = (batch[f"n_shingles_{end}"].to_numpy() for end in "ab")
            yield batch.select(["a", "b"]).filter(
                may_meet_threshold(likeness.percent / 100, *registers, *sizes)
            )

    pairs = followers.select(
        col("leader").alias("a"), col("node").alias("b")
    ).distinct()
    pairs = _join_node_attributes(
        pairs, nodes.select("node", "n_shingles", "registers")
    )
    pairs = materialize(pairs.mapInArrow(plausible, "a long, b long"))
    sets = _compute_node_shingles(
        pairs.select(explode(array("a", "b")).alias("node")), nodes, texts, likeness
    )
    counted = (array_intersect("shingles_a", "shingles_b"), "shingles_a", "shingles_b")
    linked = likeness.reached(*(F.size(shingles).cast("long") for shingles in counted))
    return _join_node_attributes(pairs, sets).filter(linked).select("a", "b")


def _find_cross_component_edges(
    followers: DataFrame,
    groups: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Links between the followers of a bucket that join different ``groups``."""
    members = materialize(
        _with_component(
            followers.filter("n_members > 2").select("bucket", "node"), groups
        )
    )
    mixed = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    members = materialize(among(members, mixed.select("bucket")))

    sets = _compute_node_shingles(members, nodes, texts, likeness)
    holders = sets.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = holders.agg(
        F.min("node").alias("node"), count("*").alias("n_holders")
    ).filter("n_holders = 1")
    unshared = unshared.groupBy("node").agg(count("*").alias("n_unshared"))
    at_best = col("n_shingles") - coalesce("n_unshared", lit(0))
    hopeful = nodes.select("node", "n_shingles", "registers").join(
        unshared, "node", "left"
    )
    hopeful = hopeful.filter(likeness.reached(at_best, col("n_shingles"), at_best))

    tiles = _assign_tiles(
        materialize(members.join(hopeful, "node")), likeness.tile_shingles
    ).join(sets, "node")
    tiles = tiles.groupBy("bucket", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, likeness), "a long, b long"
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Cut each bucket into parts, and copy a member to every pair (``low``, ``high``) that its ``part`` is in.

    The bucket's largest group has parts of its own, which need not meet each other.
    """
    weights = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + NUM_BUCKETS).alias("weight")
    )
    buckets = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / tile_shingles).alias("n_inner"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_outer"),
    )
    inner = col("component") == col("largest")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    part = when(inner, pmod(xxhash64("node"), n_inner)).otherwise(
        n_inner + pmod(xxhash64("node"), n_outer)
    )
    partners = sequence(when(inner, n_inner).otherwise(0), n_inner + n_outer - 1)
    placed = lookup(members, buckets.filter(n_outer > 0), "bucket", "inner").withColumn(
        "part", part
    )
    return placed.withColumn("partner", explode(partners)).select(
        "bucket",
        least("part", "partner").alias("low"),
        greatest("part", "partner").alias("high"),
        "part",
        "node",
        "component",
        "registers",
    )


def _find_tile_edges(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """A spanning forest of the links between a tile's two parts: fewer links than it has groups."""
    node, part, low, high = (
        tile[name].to_numpy() for name in ("node", "part", "low", "high")
    )
    group = tile["component"].to_numpy().copy()
    registers = _decode_registers(tile["registers"].combine_chunks())
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bounds = lengths_to_offsets(sizes)
    shingles = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    held = np.zeros(len(shingles), np.int64)
    waiting = part == low

    links = {"a": [], "b": []}
    for row in np.flatnonzero(part == high):
        waiting[row] = False
        fitting = likeness.reached(np.minimum(sizes, sizes[row]), sizes, sizes[row])
        others = np.flatnonzero(waiting & fitting & (group != group[row]))
        if not len(others):
            continue
        others = others[
            may_meet_threshold(
                likeness.percent / 100,
                registers[row],
                registers[others],
                sizes[row],
                sizes[others],
            )
        ]
        own = shingles[bounds[row] : bounds[row + 1]]
        held[own] = 1
        common = row_sums(
            held[shingles[concat_ranges(bounds[others], sizes[others])]],
            lengths_to_offsets(sizes[others]),
        )
        held[own] = 0
        linked = others[likeness.reached(common, sizes[row], sizes[others])]
        joined, one_of_each = np.unique(group[linked], return_index=True)
        group[np.isin(group, joined)] = group[row]
        links["a"] += [node[row]] * len(joined)
        links["b"] += list(node[linked[one_of_each]])
    return pa.table({end: pa.array(ends, pa.int64()) for end, ends in links.items()})


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. A node without links is its own."""
    return lookup(rows, groups, "node").withColumn(
        "component", coalesce("component", "node")
    )


def _join_node_attributes(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the facts about the nodes ``a`` and ``b``, with the end's name after each column's."""
    for end in "ba":
        renamed = facts.toDF(
            *(end if name == "node" else f"{name}_{end}" for name in facts.columns)
        )
        pairs = lookup(pairs, renamed, end, "inner")
    return pairs


def _decode_registers(column: pa.Array) -> np.ndarray:
    return from_binary(column, REGISTER_TYPE)[0].reshape(-1, NUM_BUCKETS)
