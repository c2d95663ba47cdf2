"""Tokenize documents with the ``tokenizers`` library and compute their global token offsets.

The library encodes less than 1 MB/s and spends nearly all of that time on words it has already seen. Texts are
therefore split into pieces at guaranteed token boundaries, and each worker caches the token ids of those pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from tokenizers import Tokenizer

from tillhouse.llm.ragged import lengths_to_offsets, iter_chunks, from_binary, to_binary
from tillhouse.llm.words import hash_strings

ID_TYPE = "<u4"
ID_BYTES = 4
# Limits for the per-worker cache of pieces and their ids, and the log2 size of its hash table.
REMEMBERED_PIECES = 1_500_000
REMEMBERED_BYTES = 28 * 2**20
SLOT_BITS = 22
PIECES_PER_CALL = 256

# Normalizers and pre-tokenizers that never look across a word boundary.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# With these steps, no token spans a visible character followed by whitespace, or an alphanumeric character followed
# by punctuation.
SPACES, PUNCTUATION = b" \t\n\r", b".,;:!?)#$%&*@"
VISIBLE, ALPHANUMERIC = 1, 2


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    texts: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    payload: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]] | None = None,
    payload_schema: str = "",
) -> DataFrame:
    """Tokenize each row of ``select_texts`` output. Only the driver needs access to the tokenizer JSON file.

    Returns ``doc_id``, ``n_tokens``, the partition id (``shard``), the row's token offset within that partition
    (``shard_start``) and any columns that ``payload`` builds from the ids and their offsets. No special tokens are added
    other than ``end_id``, and special token strings in the input are treated as plain text.
    """
    # Workers reuse the broadcast value across tasks, so an encoder cached in it is reused too.
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        chunk_start = 0
        for chunk in iter_chunks(batches):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = PieceEncoder(
                    broadcast_state.value["definition"]
                )
            ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "shard": np.full(len(chunk), shard, np.int32),
                "shard_start": chunk_start + offsets[:-1],
            }
            yield pa.record_batch(columns | (payload(ids, offsets) if payload else {}))
            chunk_start += len(ids)

    schema = "doc_id long, n_tokens long, shard int, shard_start long"
    return texts.mapInArrow(
        tokenize_partition, f"{schema}, {payload_schema}" if payload else schema
    )


def shard_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each shard's token count (``shard_tokens``) and offset (``shard_base``) from stored ``tokenize`` output."""
    totals = tokenized.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    running_total = F.sum("shard_tokens").over(Window.orderBy("shard"))
    return totals.withColumn("shard_base", running_total - col("shard_tokens"))


def with_global_start(tokenized: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``start``, each document's global token offset. The broadcast table has only one row per partition."""
    joined = tokenized.join(broadcast(offsets.select("shard", "shard_base")), "shard")
    return joined.withColumn("start", col("shard_base") + col("shard_start"))


class PieceEncoder:
    """Caching encoder that matches the library's ids for whole texts. Texts are not split for unknown tokenizers."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        self._may_cut = _splits_on_word_boundaries(json.loads(definition))
        self._endings = _endings()
        self._cut_after = np.zeros(256, np.uint8)
        self._cut_after[list(SPACES)], self._cut_after[list(PUNCTUATION)] = (
            VISIBLE,
            ALPHANUMERIC,
        )
        # Cached pieces and their ids, plus a hash table mapping each piece to its cache index.
        self._pieces = _BytesArena()
        self._ids = _BytesArena()
        self._places = np.zeros(2**SLOT_BITS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text's ids."""
        data, text_offsets = from_binary(texts, np.uint8)
        split_points = self._cuts(data, text_offsets)
        pieces = pc.dictionary_encode(to_binary(data, split_points))
        ids, piece_offsets = from_binary(
            self._ids_of(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return ids, piece_offsets[np.searchsorted(split_points, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            required_class = np.frombuffer(
                data[2:].tobytes().translate(self._cut_after), np.uint8
            )
            idx = np.flatnonzero(required_class > 0)
            is_boundary[idx + 2] = (
                self._endings[data[idx], data[idx + 1]] >= required_class[idx]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        slots = hash_strings(pieces) >> np.uint64(64 - SLOT_BITS)
        cache_idx = self._places[slots]
        is_cache_miss = pc.not_equal(self._pieces.take(cache_idx), pieces)
        new_pieces = pieces.filter(is_cache_miss)
        new_ids = pa.chunked_array(
            self._ask_library(new_pieces), pa.binary()
        ).combine_chunks()
        ids = pc.replace_with_mask(self._ids.take(cache_idx), is_cache_miss, new_ids)
        if self._pieces.has_room(new_pieces) and self._ids.has_room(new_ids):
            self._places[slots[np.flatnonzero(is_cache_miss)]] = (
                self._pieces.size + np.arange(len(new_pieces))
            )
            self._pieces.extend(new_pieces)
            self._ids.extend(new_ids)
        else:
            # Evict the newer half of the cache, since frequent pieces tend to appear early.
            self._pieces.size = self._ids.size = (self._ids.size + 1) // 2
            self._places[self._places >= self._ids.size] = 0
        return ids

    def _ask_library(self, pieces: pa.Array) -> Iterator[pa.Array]:
        """Encode pieces as pre-tokenized batches, which gives the same ids as separate calls at half the cost."""
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        for start in range(0, len(texts), PIECES_PER_CALL):
            batch = texts[start : start + PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield to_binary(
                np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
            )


class _BytesArena:
    """Byte strings stored in fixed-size buffers. Index 0 holds the empty string."""

    def __init__(self):
        self.size = 1
        self._data = np.empty(REMEMBERED_BYTES, np.uint8)
        self._bounds = np.zeros(REMEMBERED_PIECES + 1, np.int32)

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - int(self._bounds[self.size])
        return (
            self.size + len(values) < len(self._bounds)
            and values.total_values_length <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = from_binary(values, np.uint8)
        used_bytes = self._bounds[self.size]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.size : self.size + len(offsets)] = used_bytes + offsets
        self.size += len(values)

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(places)


def _splits_on_word_boundaries(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and any(
            splitter.items() <= step.items()
            for step in pre_tokenizers[:1]
            for splitter in WORD_SPLITTERS
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def _endings() -> np.ndarray:
    """Build a lookup table from the last two UTF-8 bytes to a character class: ``ALPHANUMERIC``, ``VISIBLE`` or 0."""
    table = np.zeros((256, 256), np.uint8)
    for character in filter(str.isprintable, map(chr, range(ord("!"), 0x800))):
        encoded = character.encode()
        prev_byte = encoded[0] if len(encoded) == 2 else slice(None)
        table[prev_byte, encoded[-1]] = (
            ALPHANUMERIC if character.lower().isalnum() else VISIBLE
        )
    return table
