"""Connected components by iterative graph contraction, using the same algorithm at every scale.

Each partition contracts its edges into stars with union-find. A node in several stars links their roots, and those
links form the smaller graph for the next pass, until no edges remain. Later passes choose roots pseudo-randomly, which
shrinks long chains by a constant factor per pass. A high-degree node never has all its neighbours collected in one
task, only one root from each contracted batch of edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.limits import MAX_EDGES_IN_MEMORY
from tillhouse.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small, lookup
from tillhouse.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` of the edges ``(a, b)``, with its ``component``: the smallest node in that component.

    Nodes may be numbers or strings. A node whose only edges are self-loops or have a null endpoint is omitted.
    """
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A node's final label is also a node of the same pass, so the longest node bounds the size of both columns.
    label_bytes = count("*") * (
        2 * coalesce_zero(F.max(octet_length(col("node").cast("string"))))
        + ROW_OVERHEAD_BYTES
    )
    passes = []
    edges = _canonicalize_edges(edges).distinct()
    while True:
        sorted_roots = sort_array(collect_set(struct(xxhash64("root"), "root")))
        roots = (
            _local_union_find(edges, shuffled=bool(passes))
            .groupBy("node")
            .agg(sorted_roots["root"].alias("roots"))
        )
        roots, (remaining_edges, size_bytes) = materialize_with_metrics(
            roots, F.sum(size("roots") - 1), label_bytes
        )
        passes.append((roots.select("node", col("roots")[0].alias("root")), size_bytes))
        if not remaining_edges:
            break
        edges = _canonicalize_edges(
            roots.select(col("roots")[0].alias("a"), explode("roots").alias("b"))
        )
        # Full partitions contract far more than sparse ones, so reduce the partition count as the graph shrinks.
        edges = edges.repartition(
            min(
                math.ceil(remaining_edges / MAX_EDGES_IN_MEMORY.of(edges)),
                max_partitions,
            )
        )

    # First-pass roots are the smallest nodes of their stars, so they include the smallest node of each component.
    (labels, _), *later_passes = passes
    return (
        _propagate_labels(labels, _resolve_min_nodes(later_passes))
        if later_passes
        else labels
    ).toDF("node", "component")


def star_edges(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Build edges that link each node to the smallest node with the same ``keys``, instead of linking all pairs."""
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_largest")
    )
    hubs = hubs.filter(col("a") < col("_largest"))
    return lookup(df, hubs, keys, "inner").select("a", col(node_col).alias("b"))


def relabel_edges(
    edges: DataFrame, mapping: DataFrame, old_col: str, new_col: str
) -> DataFrame:
    """Relabel both endpoints of each edge using ``mapping``, which must have a row for every node."""
    for endpoint in ("a", "b"):
        renamed = mapping.select(
            col(old_col).alias(endpoint), col(new_col).alias("_new")
        )
        edges = (
            lookup(edges, renamed, endpoint, "inner")
            .withColumn(endpoint, col("_new"))
            .drop("_new")
        )
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _resolve_min_nodes(passes: list[tuple[DataFrame, int]]) -> DataFrame:
    """Map each node in the first of ``passes`` to the smallest node that those passes connect it to."""
    labels, size_bytes = passes[-1]
    for node_roots, pass_bytes in reversed(passes[:-1]):
        labels = materialize(
            _propagate_labels(node_roots, broadcast_if_small(labels, size_bytes))
        )
        size_bytes = pass_bytes
    min_nodes = broadcast_if_small(
        labels.groupBy("root").agg(F.min("node").alias("smallest")), size_bytes
    )
    return broadcast_if_small(
        lookup(labels, min_nodes, "root").select("node", "smallest"), size_bytes
    )


def _propagate_labels(node_roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the labels of a contracted graph back to the nodes that were merged into it."""
    labelled = lookup(node_roots, labels.toDF("root", "final"), "root")
    return labelled.select("node", coalesce("final", "root").alias("root"))


def _local_union_find(edges: DataFrame, shuffled: bool) -> DataFrame:
    """Run union-find within each partition, returning every ``node`` with the ``root`` of each star it belongs to.

    A root is the smallest node of its star or, if ``shuffled``, the one with the smallest hash.
    """
    max_edges = MAX_EDGES_IN_MEMORY.of(edges)

    # Nested so that these functions are pickled by value and executors do not need this package installed.
    def find_roots(edge_table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_tables(
            pa.table({"hash": edge_table[f"hash_{end}"], "node": edge_table[end]})
            for end in "ab"
        )
        nodes = endpoints.sort_by([("hash", "ascending"), ("node", "ascending")])[
            "node"
        ].unique()
        a, b = (pc.index_in(edge_table[end], nodes).to_numpy() for end in "ab")
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for offset in range(0, len(batch), max_edges):
                buffer.append(batch.slice(offset, max_edges))
                if sum(map(len, buffer)) >= max_edges:
                    yield find_roots(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield find_roots(pa.Table.from_batches(buffer))

    hashed = edges.withColumns(
        {f"hash_{end}": xxhash64(end) if shuffled else lit(0) for end in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
