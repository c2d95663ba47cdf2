"""HyperMinHash sketches (Yu and Weber, IEEE TKDE 2020).

The high bits of an element's hash select a bucket. Each bucket's register stores its minimum hash in floating-point
form: the position of the leading one and the next ten bits, using 16 bits instead of 64.

Small sets leave buckets empty, and empty LSH bands would collide with each other. Sketches are therefore densified by
rehashing the elements to fill those buckets (Dahlgaard, Knudsen and Thorup, FOCS 2017). Densified registers are
flagged so that they are used for banding but ignored by the estimator.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.ragged import parent_row_indices, concat_ranges
from tillhouse.llm.words import GOLDEN, mix64

BUCKET_BITS = 7
EXPONENT_BITS = 5
MANTISSA_BITS = 10
NUM_BUCKETS = 2**BUCKET_BITS
REGISTER_TYPE, REGISTER_BYTES = "<u2", 2
DENSIFIED_FLAG = 1 << (EXPONENT_BITS + MANTISSA_BITS)

MAX_EXPONENT = 2**EXPONENT_BITS - 1
VALUE_BITS = MAX_EXPONENT + MANTISSA_BITS
# This many probes leave about one bucket in 3,000 empty.
DENSIFICATION_PROBES = 8 * NUM_BUCKETS
# A pair is pruned only if its estimate is this many standard errors below the threshold.
SAFETY_MARGIN = 5


def build_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. A register of 0 marks an empty bucket."""
    sizes = np.diff(offsets)
    n_rounds = np.where(sizes > 0, -(-DENSIFICATION_PROBES // np.maximum(sizes, 1)), 0)
    set_indices = parent_row_indices(n_rounds)
    rounds = concat_ranges(np.zeros_like(n_rounds), n_rounds).astype(np.uint64)
    rounds = np.repeat(rounds, sizes[set_indices])
    hashes = mix64(
        elements[concat_ranges(offsets[set_indices], sizes[set_indices])]
        + rounds * np.uint64(GOLDEN)
    )
    register_indices = np.repeat(set_indices * NUM_BUCKETS, sizes[set_indices]) + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)

    empty_sentinel = np.iinfo(np.int64).max
    value_mask = 2**VALUE_BITS - 1
    min_hashes = np.full(len(sizes) * NUM_BUCKETS, empty_sentinel)
    np.minimum.at(
        min_hashes,
        register_indices,
        (rounds.view(np.int64) << VALUE_BITS) | (hashes.view(np.int64) & value_mask),
    )
    values = min_hashes & value_mask
    exponents = np.minimum(VALUE_BITS - np.frexp(values)[1] + 1, MAX_EXPONENT)
    mantissas = (values >> (MAX_EXPONENT - exponents)) % 2**MANTISSA_BITS
    registers = (
        (exponents << MANTISSA_BITS)
        | mantissas
        | np.where(min_hashes > value_mask, DENSIFIED_FLAG, 0)
    )
    return (
        np.where(min_hashes == empty_sentinel, 0, registers)
        .astype(REGISTER_TYPE)
        .reshape(-1, NUM_BUCKETS)
    )


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for non-empty sets and the number of buckets it is based on."""
    occupied_a, occupied_b = (
        (registers > 0) & (registers < DENSIFIED_FLAG) for registers in (a, b)
    )
    n_matches = (occupied_a & (a == b)).sum(-1)
    n_occupied = (occupied_a | occupied_b).sum(-1)
    return (n_matches - expected_collisions(size_a, size_b)) / n_occupied, n_occupied


def may_meet_threshold(
    threshold: float,
    a: np.ndarray,
    b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> np.ndarray:
    """Return whether the Jaccard similarity of two sets could reach ``threshold``, allowing for estimation error."""
    estimate, n_occupied = estimate_jaccard(a, b, size_a, size_b)
    return (
        estimate
        >= threshold
        - SAFETY_MARGIN * np.sqrt(threshold * (1 - threshold) / n_occupied)
        - 1 / n_occupied
    )


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed. For each exponent, the product of the two densities is integrated
    over its range and multiplied by the width of one mantissa step.
    """
    rate_a = np.asarray(size_a) / NUM_BUCKETS
    rate_b = np.asarray(size_b) / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, MAX_EXPONENT + 1)
    tail_probs = np.exp(-np.multiply.outer(rate_a + rate_b, lower_bounds))
    return (
        NUM_BUCKETS
        * rate_a
        * rate_b
        / (rate_a + rate_b)
        * ((tail_probs - tail_probs**2) @ lower_bounds)
        / 2**MANTISSA_BITS
    )
