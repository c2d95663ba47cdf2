"""The words of a chunk of texts inside a task, and hashes of runs of them."""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.ragged import lengths_to_offsets, concat_ranges

# The multipliers of the SplitMix64 generator: its increment, and the two of its finaliser.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


class Words(NamedTuple):
    """Each word as its place in the chunk's ``vocabulary``, so that work on a word is done once."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The words of each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return hash_strings(self.vocabulary, seed).take(self.codes)

    def window_starts(self, width: int) -> np.ndarray:
        """Every place where ``width`` words of one text begin."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def text_at(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that each place lies in."""
        return np.searchsorted(self.bounds, places, "right") - 1


def split_words(texts: pa.Array) -> Words:
    """The runs of characters between ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    coded = pc.dictionary_encode(flat)
    empty = np.flatnonzero(pc.binary_length(flat).to_numpy() == 0)
    bounds = lengths_to_offsets(parts.value_lengths().to_numpy())
    return Words(
        np.delete(coded.indices.to_numpy(), empty),
        bounds - np.searchsorted(empty, bounds),
        coded.dictionary,
    )


def extract_normalized_words(texts: pa.Array, characters: str = r"\pL\pM\pN") -> Words:
    """The lower-cased runs of a class of characters, by default those of letters and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{characters} ]+", " ")
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each text or binary value."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX_SECOND)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 1 to ``count``, modulo 2 ** 64."""
    return np.cumprod(np.full(count, base, np.uint64))


def hash_slices(
    values: np.ndarray, firsts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """A hash of each run ``values[first:end]`` that depends on its content alone. ``base`` is odd."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=prefix[1:])
    return mix64(
        (prefix[ends] - prefix[firsts])
        * powers(pow(base, -1, 2**64), len(values) + 1)[firsts]
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of some texts as numbers, and the bounds of each text's."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def hash_char_ngrams(
    strings: pa.Array, sizes: range, bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size, the n-grams of some words as hashes of so many bits, and the bounds of each word's.

    A word has a space before and after it, so that its beginning and end are n-grams of their own.
    """
    blank = pa.scalar("", strings.type)
    points, bounds = code_points(
        pc.binary_join_element_wise(blank, strings, blank, pa.scalar(" ", strings.type))
    )
    lengths = np.diff(bounds)
    room = np.repeat(bounds[1:], lengths) - np.arange(len(points))
    rolling = np.zeros(len(points) + 1, np.uint64)
    grams = []
    for size in range(1, sizes.stop):
        rolling = (rolling[:-1] + points[size - 1 :]) * np.uint64(GOLDEN)
        if size in sizes:
            hashes = rolling[room[: len(rolling)] >= size] >> np.uint64(64 - bits)
            grams.append(
                (
                    hashes.view(np.int64),
                    lengths_to_offsets(np.maximum(lengths - size + 1, 0)),
                )
            )
    return grams
