"""Helpers for building small test corpora. All texts in these tests, including insults and license lines, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    key row kept score name value ids start length offset words label spans node shard n_rows n_tokens n_words position
    hash toxic item_id keep_id component_id predicted lang_pred repeated""".split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate reproducible random words that are unlikely to overlap between seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_words(words: list[str], *positions: int) -> str:
    """Join the words into a text, replacing those at the given positions."""
    return " ".join(
        f"changed{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def split_words(doc_text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", doc_text or "")


# Exceeds the chunk size, so it is processed on its own.
LONG_TEXT = text("long", 360_000)

# Null, empty and blank texts, null IDs, duplicate rows, an ID with two texts, and non-ASCII characters.
EDGE_CASE_ROWS = [
    (-3, None),
    (-2, ""),
    (-1, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, text("nameless", 30)),
    *[(9_001, text("repeated", 30))] * 3,
    (9_002, text("one", 30)),
    (9_002, text("other", 30)),
    (2**62, "İß ΣΑΣ e\u0301 \U0001f600 a\u00a0b\u2003c \x00 漢字 <|endoftext|>"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text)`` pairs, adding every column in ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return docs.withColumns(
        {
            name: lit(None if len(name) % 2 else name).cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def id_order(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
