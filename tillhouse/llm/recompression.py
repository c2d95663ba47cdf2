"""Recompression (Jeż, Journal of the ACM 2016) of word sequences, so that identical passages get identical anchors.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet into left
and right symbols and replaces every adjacent left-right pair with a new symbol. A symbol's name and side are derived
from a hash of its content, so they are consistent across the corpus without any coordination between tasks.

Whether a symbol is created depends only on a few surrounding words, called its context. Every copy of a passage
therefore has the same interior symbols (those whose context lies inside it), regardless of the surrounding text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.ragged import changes
from tillhouse.llm.words import GOLDEN, MIX_FIRST, mix64, hash_slices

# Anchor collisions only add verification work; they do not affect correctness.
ANCHOR_BITS = 48
MAX_WINDOW_WORDS = 2**14 - 1


class Symbols(NamedTuple):
    """One parse level: each symbol's name (a hash), its word offsets, and the start and end offsets of its context."""

    names: np.ndarray
    bounds: np.ndarray
    context_firsts: np.ndarray
    context_ends: np.ndarray


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Apply ``rounds`` rounds of recompression to the word hashes and return the resulting symbols."""
    offsets = np.arange(len(word_hashes) + 1)
    symbols = Symbols(word_hashes, offsets, offsets[:-1], offsets[1:])
    for round_no in range(rounds if len(word_hashes) else 0):
        symbols = _replace_pairs(_replace_runs(symbols), round_no)
    return symbols


def anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return an anchor for each window of ``width`` words: the hash of a top-level interior symbol and its context.

    The choice depends only on the words in the window. It prefers multi-word symbols, then short contexts, which many
    adjacent windows can share. A window with no interior symbol (e.g. inside a long run) falls back to its own hash.
    """
    # Ignoring runs, round k can shrink the interior by 2 ** k words at each end.
    symbols = recompress(word_hashes, rounds=((width + 3) // 4).bit_length() - 1)
    starts = symbols.context_firsts
    ends = symbols.context_ends
    candidates = np.flatnonzero(
        (ends - starts <= width) & (starts >= 0) & (ends <= len(word_hashes))
    )
    starts = starts[candidates]
    ends = ends[candidates]
    is_single_word = np.diff(symbols.bounds)[candidates] == 1
    anchor_hashes = _truncate_hashes(
        symbols.names[candidates] + hash_slices(word_hashes, starts, ends)
    )
    ranks = (
        (is_single_word * (MAX_WINDOW_WORDS + 1) + ends - starts) << ANCHOR_BITS
    ) | anchor_hashes

    sentinel = np.iinfo(np.int64).max
    best = np.full(len(word_hashes), sentinel)
    while len(starts):
        np.minimum.at(best, starts, ranks)
        fits_earlier = np.flatnonzero((ends - starts < width) & (starts > 0))
        starts = starts[fits_earlier] - 1
        ends = ends[fits_earlier]
        ranks = ranks[fits_earlier]
    best = best[window_starts]
    missing = np.flatnonzero(best == sentinel)
    best &= 2**ANCHOR_BITS - 1
    best[missing] = _truncate_hashes(
        hash_slices(word_hashes, window_starts[missing], window_starts[missing] + width)
    )
    return best


def _replace_runs(symbols: Symbols) -> Symbols:
    offsets = np.append(np.flatnonzero(changes(symbols.names)), len(symbols.names))
    names = symbols.names[offsets[:-1]]
    run_lengths = np.diff(offsets).astype(np.uint64)
    runs = np.flatnonzero(run_lengths > 1)
    names[runs] = mix64(names[runs] + run_lengths[runs] * np.uint64(MIX_FIRST))
    # A run's boundaries depend on both of its neighbours.
    return _merge_symbols(symbols, offsets, names, looks_back=1, looks_ahead=1)


def _replace_pairs(symbols: Symbols, round_no: int) -> Symbols:
    is_right = (symbols.names >> np.uint64(round_no) & np.uint64(1)).astype(bool)
    offsets = np.flatnonzero(
        np.concatenate([[True], is_right[:-1] | ~is_right[1:], [True]])
    )
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    names = symbols.names[first_idx]
    pairs = np.flatnonzero(first_idx < last_idx)
    names[pairs] = mix64(
        names[pairs] * np.uint64(GOLDEN) + symbols.names[last_idx[pairs]]
    )
    # An unpaired symbol depends on the neighbour it could have been paired with.
    return _merge_symbols(
        symbols,
        offsets,
        names,
        looks_back=is_right[first_idx],
        looks_ahead=~is_right[last_idx],
    )


def _merge_symbols(
    symbols: Symbols,
    offsets: np.ndarray,
    names: np.ndarray,
    looks_back: np.ndarray | int,
    looks_ahead: np.ndarray | int,
) -> Symbols:
    """Build the next parse level. Each context spans those of the symbol's children and the neighbours it depends on."""
    context_starts = np.concatenate([[-1], symbols.context_firsts])[
        offsets[:-1] + 1 - looks_back
    ]
    context_ends = np.append(symbols.context_ends, symbols.bounds[-1] + 1)[
        offsets[1:] - 1 + looks_ahead
    ]
    return Symbols(names, symbols.bounds[offsets], context_starts, context_ends)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ANCHOR_BITS)).view(np.int64)
