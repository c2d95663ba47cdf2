"""Simple-8b word-aligned encoding (Anh and Moffat, Software: Practice and Experience 2010), with escapes.

The top four bits of each little-endian 64-bit word are a selector giving the count and bit width of the values packed
into the other 60 bits, least significant first. The value 0 is an escape marker for the next id in a separate list.
That list holds the rare large ids, which would otherwise increase the bit width of all their neighbours. Every other id
is stored as id + 1.

Blocks never share a word, so they can all be encoded in one vectorized pass and decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.ragged import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60
WORD_TYPE = "<u8"


class EncodedBlocks(NamedTuple):
    """Encoded words and escaped ids, with each block's offsets into both arrays."""

    words: np.ndarray
    word_bounds: np.ndarray
    escapes: np.ndarray
    escape_bounds: np.ndarray


def encode(
    ids: np.ndarray, block_offsets: np.ndarray, inline_bits: int
) -> EncodedBlocks:
    """Encode non-empty blocks of uint32 ids, escaping ids that need more than ``inline_bits`` bits."""
    escape_idx = np.flatnonzero(ids >= 2**inline_bits - 1)
    values = np.concatenate([ids + np.uint32(1), np.zeros(COUNTS[0], np.uint32)])
    values[escape_idx] = 0
    selectors = _densest_selectors(values, len(ids))
    word_starts = _word_starts(selectors, block_offsets)
    selectors = selectors[word_starts]
    word_offsets = np.searchsorted(word_starts, block_offsets)

    words = np.zeros(len(word_starts), WORD_TYPE)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        positions = word_starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            payload |= values[slot:].take(positions).astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_idx] = payload
    # Zero the unused slots in each block's last word so that ids from the next block do not leak into it.
    last_idx = word_offsets[1:] - 1
    used_bits = (block_offsets[1:] - word_starts[last_idx]) * np.take(
        WIDTHS, selectors[last_idx]
    )
    words[last_idx] &= ((1 << used_bits) - 1).astype(np.uint64)
    words |= selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    return EncodedBlocks(
        words, word_offsets, ids[escape_idx], np.searchsorted(escape_idx, block_offsets)
    )


def decode(
    words: np.ndarray,
    word_offsets: np.ndarray,
    escapes: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Decode blocks into a flat array of ids. ``lengths`` gives the number of ids in each block."""
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    counts = np.take(COUNTS, selectors)
    counts[word_offsets[1:] - 1] -= (
        np.diff(lengths_to_offsets(counts)[word_offsets]) - lengths
    )
    word_starts = lengths_to_offsets(counts)

    # Unused slots are zero, so adding them to the next block's values has no effect.
    values = np.zeros(word_starts[-1] + COUNTS[0], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        positions = word_starts[word_idx]
        payload = words[word_idx]
        for slot in range(COUNTS[selector] if width else 0):
            values[slot:][positions] += (
                (payload >> np.uint64(slot * width)) & np.uint64(2**width - 1)
            ).astype(np.uint32)
    values = values[: word_starts[-1]]
    escape_idx = np.flatnonzero(values == 0)
    if len(escape_idx) != len(escapes):
        raise ValueError(
            f"the words call for {len(escape_idx)} escaped ids, but there are {len(escapes)}"
        )
    values -= np.uint32(1)
    values[escape_idx] = escapes
    return values


def _densest_selectors(values: np.ndarray, size: int) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    selectors = np.full(size, len(COUNTS) - 1, np.uint8)
    rolling_max, span = values, 1
    for count, width in zip(COUNTS[-2::-1], WIDTHS[-2::-1]):
        rolling_max = np.maximum(
            rolling_max[: span - count], rolling_max[count - span :]
        )
        span = count
        fits = rolling_max[:size] < 2**width
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(selectors), bool)
    counts = np.array(COUNTS)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_start)
