"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from functools import cache


def brute_force_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict[Hashable, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def trigram_similarity(a: str, b: str) -> float:
    trigrams_a, trigrams_b = (
        {text[start : start + 3] for start in range(len(text) - 2)} for text in (a, b)
    )
    return len(trigrams_a & trigrams_b) / max(1, len(trigrams_a | trigrams_b))
