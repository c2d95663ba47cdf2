"""Resolve privacy requests to data subjects. A request from one account covers all of that customer's data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.text import normalize_text
from tillhouse.identity.graph import MASTER_ID_COLUMN, assign_master_ids
from tillhouse.operators.joins import among, broadcast_if_small, build_key_set
from tillhouse.storage.scratch import materialize

ERASURE, ACCESS = "erasure", "access"


def get_requests_by_type(
    requests: DataFrame, graph: DataFrame, request_type: str
) -> DataFrame:
    """Return the requests of the given type, each with its account's master ID (null for unknown accounts)."""
    return assign_master_ids(
        requests.filter(normalize_text("request_type") == request_type), graph
    )


def get_request_subjects(
    requests: DataFrame, graph: DataFrame, request_type: str
) -> DataFrame:
    """Return the master IDs that have a request of the given type, as a key set (see ``build_key_set``)."""
    return build_key_set(
        get_requests_by_type(requests, graph, request_type).dropna(
            subset=[MASTER_ID_COLUMN]
        ),
        MASTER_ID_COLUMN,
    )


def get_subject_subgraph(graph: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the subjects' subgraph, broadcast if small so that joins to large tables usually avoid a shuffle."""
    return broadcast_if_small(materialize(among(graph, subjects)))
