"""Build the identity graph, which maps every known identifier to its customer's master id.

Identifiers that appear on the same record belong to the same customer. Each record is represented by its
highest-priority identifier, its *anchor*, so only identifiers seen with multiple anchors produce edges, and only
those edges are used to compute connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    sha2,
    substr,
    substring_index,
    when,
)

from tillhouse.operators.components import connected_components, star_edges
from tillhouse.operators.joins import lookup
from tillhouse.operators.sieve import KeyFilter
from tillhouse.storage.scratch import materialize

# Identifier types in priority order (most trusted first), mapped to their record columns.
IDENTIFIER_COLUMNS = {
    "loyalty_id": "loyalty_id",
    "email": "email",
    "phone": "phone_number",
    "user_id": "user_id",
}
GRAPH_KEY = ("identifier_type", "identifier_value")
MASTER_ID_COLUMN = "master_user_id"
# The identifier type that trust-based stitching uses for marketplace documents.
DOCUMENT_ID = "doc_id"

# A node is encoded as an identifier's rank digit followed by its value, so the smallest node has the highest priority.
# An existing customer's node concatenates rank 0, its smallest identifier node, the separator and its master id.
_STORED_RANK = "0"
_SEPARATOR = "\0"


@dataclass(frozen=True)
class GraphExtension:
    """The changes that result from adding new records to a stored graph."""

    # The graph rows that are new or may have changed.
    rows: DataFrame
    # One row of retired_master_id, surviving_master_id and identifiers_moved per customer merged into another.
    merges: DataFrame


def generate_master_id(
    identifier_type: Column | str, identifier_value: Column | str
) -> Column:
    """Hash a new customer's highest-priority identifier into a master id that is stable across rebuilds."""
    return sha2(concat(identifier_type, lit(":"), identifier_value), 256)


def stitch_identities(records: DataFrame) -> DataFrame:
    """Build the graph of all identifiers in the records, following transitive links to any depth."""
    edges = materialize(_build_identifier_edges(records))
    labeled_nodes = _place(
        edges, connected_components(star_edges(edges, ["node"], "anchor"))
    )
    return _to_graph_rows(
        labeled_nodes, generate_master_id(*_decode_node(col("component")))
    )


def extend(graph: DataFrame, records: DataFrame) -> GraphExtension:
    """Compute an incremental update to a stored graph without reprocessing earlier records.

    Existing master ids are preserved. If a record links multiple existing customers, the one with the
    highest-priority stored identifier survives.
    """
    edges = materialize(_build_identifier_edges(records))
    stored_nodes = graph.withColumn("node", _encode_node())
    matched_nodes = materialize(
        KeyFilter.of_distinct(edges, "node").among(stored_nodes)
    )
    candidate_nodes = KeyFilter.of(matched_nodes.select(MASTER_ID_COLUMN)).candidates(
        stored_nodes
    )
    # Collapse each existing customer into a single node, regardless of how many identifiers it has.
    customers = materialize(
        candidate_nodes.groupBy(MASTER_ID_COLUMN).agg(
            concat(
                lit(_STORED_RANK), F.min("node"), lit(_SEPARATOR), MASTER_ID_COLUMN
            ).alias("anchor"),
            count("*").alias("identifiers_moved"),
        )
    )
    edges = edges.unionByName(
        materialize(
            lookup(matched_nodes, customers, MASTER_ID_COLUMN).select(edges.columns)
        )
    )
    components = materialize(
        connected_components(star_edges(edges, ["node"], "anchor"))
    )

    root_node = col("component")
    surviving_id = substring_index(root_node, _SEPARATOR, -1)
    master_id = when(root_node.startswith(_STORED_RANK), surviving_id).otherwise(
        generate_master_id(*_decode_node(root_node))
    )
    retired_customers = customers.join(
        components.withColumnRenamed("node", "anchor"), "anchor"
    ).filter(root_node != col("anchor"))
    retired_customers = materialize(retired_customers)
    retired_filter = KeyFilter.of(retired_customers.select(MASTER_ID_COLUMN))
    reassigned_nodes = materialize(
        lookup(
            retired_filter.candidates(stored_nodes),
            retired_customers,
            MASTER_ID_COLUMN,
            "inner",
        )
    )
    reassigned_outside_batch = reassigned_nodes.join(
        retired_filter.candidates(matched_nodes), "node", "left_anti"
    )
    upsert_rows = _to_graph_rows(_place(edges, components), master_id).union(
        _to_graph_rows(reassigned_outside_batch, surviving_id)
    )
    retired_col = col(MASTER_ID_COLUMN).alias("retired_master_id")
    surviving_col = surviving_id.alias("surviving_master_id")
    return GraphExtension(
        upsert_rows,
        retired_customers.select(retired_col, surviving_col, "identifiers_moved"),
    )


def assign_master_ids(
    df: DataFrame, graph: DataFrame, how: str = "left", by_document: bool = False
) -> DataFrame:
    """Add each row's master id, joining on the first non-null of its user id, cleansed email and phone number.

    Uses whichever of those columns are present. With ``how="inner"``, rows without a master id are dropped.
    Set ``by_document`` for a graph that contains marketplace document ids, since their other identifiers may be shared.
    """
    columns = {
        id_type: IDENTIFIER_COLUMNS[id_type]
        for id_type in ("user_id", "email", "phone")
    }
    if by_document:
        columns = {
            "user_id": "user_id",
            DOCUMENT_ID: "record_id" if "record_id" in df.columns else "doc_id",
        }
    id_types = [id_type for id_type, column in columns.items() if column in df.columns]
    id_values = [col(columns[id_type]).cast("string") for id_type in id_types]
    first_id_type = coalesce(
        *(
            when(value.isNotNull(), id_type)
            for id_type, value in zip(id_types, id_values)
        )
    )
    keyed_df = df.withColumns(
        dict(zip(GRAPH_KEY, (first_id_type, coalesce(*id_values))))
    )
    master_ids = graph.filter(col("identifier_type").isin(id_types)).select(
        *GRAPH_KEY, MASTER_ID_COLUMN
    )
    return lookup(keyed_df, master_ids, GRAPH_KEY, how).drop(*GRAPH_KEY)


def with_best_identifier(graph: DataFrame) -> DataFrame:
    """Add ``best_identifier``, the highest-priority identifier of each row's master id, as ``type:value``."""
    best_nodes = graph.groupBy(MASTER_ID_COLUMN).agg(
        F.min(_encode_node()).alias("node")
    )
    best_identifiers = best_nodes.select(
        MASTER_ID_COLUMN,
        concat_ws(":", *_decode_node(col("node"))).alias("best_identifier"),
    )
    return lookup(graph, best_identifiers, MASTER_ID_COLUMN)


def _build_identifier_edges(records: DataFrame) -> DataFrame:
    """Return the distinct edges from each identifier's ``node`` to the ``anchor`` of each record containing it."""
    nodes = [
        concat(lit(str(rank)), col(column).cast("string"))
        for rank, column in enumerate(IDENTIFIER_COLUMNS.values(), 1)
        if column in records.columns
    ]
    return (
        records.select(
            explode(array(*nodes)).alias("node"),
            coalesce(*nodes).alias("anchor"),
            "received_at",
        )
        .filter(col("node").isNotNull())
        .groupBy("node", "anchor")
        .agg(F.max("received_at").alias("last_seen_timestamp"))
    )


def _place(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Label each identifier node with its ``component``, the smallest node belonging to the same customer."""
    identifiers = edges.groupBy("node").agg(
        F.min("anchor").alias("anchor"),
        F.max("last_seen_timestamp").alias("last_seen_timestamp"),
    )
    labeled_nodes = lookup(
        identifiers, components.withColumnRenamed("node", "anchor"), "anchor"
    )
    return labeled_nodes.withColumn("component", coalesce("component", "anchor"))


def _to_graph_rows(labeled_nodes: DataFrame, master_id: Column) -> DataFrame:
    id_type, id_value = _decode_node(col("node"))
    return labeled_nodes.select(
        id_type.alias("identifier_type"),
        id_value.alias("identifier_value"),
        master_id.alias(MASTER_ID_COLUMN),
        "last_seen_timestamp",
    )


def _encode_node() -> Column:
    rank = array_position(lit(list(IDENTIFIER_COLUMNS)), col("identifier_type"))
    return concat(rank.cast("string"), "identifier_value")


def _decode_node(node: Column) -> tuple[Column, Column]:
    return get(
        lit(list(IDENTIFIER_COLUMNS)), node.substr(1, 1).cast("int") - 1
    ), substr(node, lit(2))
