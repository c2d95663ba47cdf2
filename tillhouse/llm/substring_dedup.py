"""Substring deduplication: use ``recompression`` to remove passages that already appear in an earlier document.

1. Assign each sliding window of words a high-level symbol as its anchor. Identical windows have the same anchor, and
   consecutive windows sharing one collapse into an anchor run, so only about one row per four words is shuffled.
2. Compare the fingerprints of runs that share an anchor. This verifies the interior of a long duplicate passage.
3. Where runs with the same anchor differ (e.g. at the ends of a duplicate passage), compare their windows individually.
4. Remove the words covered by duplicate runs and windows.

Each task resolves duplicates within a chunk locally and sends only one representative row to the global comparison, so
even a passage found in a third of the corpus does not cause skew. A false match requires a fingerprint collision in at
least 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from tillhouse.llm.documents import select_texts
from tillhouse.llm.ragged import (
    lengths_to_offsets,
    changes,
    iter_chunks,
    concat_ranges,
    to_lists,
)
from tillhouse.llm.recompression import MAX_WINDOW_WORDS, anchors
from tillhouse.llm.words import MIX_SECOND, Words, mix64, hash_slices, split_words
from tillhouse.storage.scratch import materialize

WINDOW_WORDS = 13
# Task-local status of an anchor run. WARNING tells other rows with the same anchor that the task saw differing runs.
OPEN, REPEATED, DOUBTFUL, WARNING = range(4)
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<first_word: long, n_words: long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns, for each input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single spaces) and the
    ``removed`` spans.

    Rows with the same id, including duplicate rows, are not deduplicated against each other, nor are repeats within a
    single text. Rows with a null id cannot be ordered, so they are excluded from matching but still returned. Null or
    blank text has no words, and long texts are searched in full. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 1 <= window_words <= MAX_WINDOW_WORDS:
        raise ValueError(f"window_words must lie between 1 and {MAX_WINDOW_WORDS}")
    texts = select_texts(docs)
    with_id = texts.filter("doc_id IS NOT NULL")
    without_id = texts.filter("doc_id IS NULL")

    runs = materialize(_classify_anchor_runs(with_id, window_words))
    candidates = with_id.join(
        runs.filter("size(doubtful) > 0").drop("repeated"), "doc_id"
    )
    duplicates = runs.drop("doubtful").join(
        _find_duplicate_windows(candidates, window_words), "doc_id", "left"
    )
    # Union order matters: Spark re-aliases the first input's columns, which would stop the two joins from reusing the
    # shuffle of the texts.
    annotated = without_id.unionByName(
        with_id.join(duplicates, "doc_id", "left"), allowMissingColumns=True
    )
    return annotated.mapInArrow(
        lambda batches: _remove_duplicate_windows(batches, window_words), RESULT_SCHEMA
    )


class _AnchorRuns(NamedTuple):
    """A chunk's runs of consecutive windows sharing an anchor: row index, word range, anchor and fingerprint."""

    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    fingerprints: np.ndarray


def _find_anchor_runs(words: Words, hashes: np.ndarray, width: int) -> _AnchorRuns:
    starts = words.window_starts(width)
    window_anchors = anchors(hashes, starts, width)
    run_offsets = np.append(
        np.flatnonzero(changes(window_anchors, words.text_at(starts))), len(starts)
    )
    run_starts = starts[run_offsets[:-1]]
    run_ends = starts[run_offsets[1:] - 1] + width
    fingerprints = hash_slices(hashes, run_starts, run_ends).view(np.int64)
    return _AnchorRuns(
        words.text_at(run_starts),
        run_starts,
        run_ends,
        window_anchors[run_offsets[:-1]],
        fingerprints,
    )


def _classify_anchor_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return, per ``doc_id``, the fully duplicated runs (``repeated``) and possible partial matches (``doubtful``)."""

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            runs = _find_anchor_runs(words, words.hashes(), width)
            doc_ids = chunk["doc_id"].to_numpy()[runs.rows]
            anchor, fingerprint, doc_id = _sorted_distinct(
                runs.anchors, runs.fingerprints, doc_ids
            )
            is_group_start = changes(anchor)
            is_duplicate = ~changes(anchor, fingerprint)
            group_ids = np.cumsum(is_group_start) - 1
            has_mismatch = (np.bincount(group_ids, ~is_duplicate) > 1)[group_ids]
            verdict = np.select(
                [is_duplicate, has_mismatch], [REPEATED, DOUBTFUL], OPEN
            ).astype(np.int32)
            rows = pa.record_batch(
                {
                    "fingerprint": fingerprint,
                    "anchor": anchor,
                    "doc_id": doc_id,
                    "verdict": verdict,
                }
            )
            yield rows
            warning_rows = rows.filter(is_group_start & has_mismatch).drop_columns(
                "verdict"
            )
            yield warning_rows.append_column(
                "verdict", pa.array(np.full(len(warning_rows), WARNING, np.int32))
            )

    occurrences = texts.mapInArrow(
        emit_runs, "fingerprint long, anchor long, doc_id long, verdict int"
    )
    verdict = col("verdict")
    doc_id = col("doc_id")
    occurrences = occurrences.withColumn(
        "salt", when(verdict.isin(REPEATED, DOUBTFUL), doc_id)
    )
    by_run = Window.partitionBy("anchor", "salt", "fingerprint")
    by_anchor = Window.partitionBy("anchor", "salt").orderBy("fingerprint")
    by_anchor = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fingerprints_differ = F.min("fingerprint").over(by_anchor) != F.max(
        "fingerprint"
    ).over(by_anchor)
    flagged = occurrences.withColumn(
        "mixed", fingerprints_differ | (F.max(verdict).over(by_anchor) != OPEN)
    )
    flagged = flagged.withColumn(
        "whole", (verdict == REPEATED) | (doc_id > F.min(doc_id).over(by_run))
    )
    matches_by_doc = flagged.filter("whole OR mixed").groupBy("doc_id")
    return matches_by_doc.agg(
        collect_set(when(col("whole"), col("fingerprint"))).alias("repeated"),
        collect_set(when(~col("whole"), col("fingerprint"))).alias("doubtful"),
    )


def _find_duplicate_windows(candidates: DataFrame, width: int) -> DataFrame:
    """Return, per ``doc_id``, the ``windows`` in its ``doubtful`` runs that also appear in an earlier document."""

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            hashes = words.hashes()
            runs = _find_anchor_runs(words, hashes, width)
            is_candidate = _is_in_row_list(
                chunk["doubtful"], runs.rows, runs.fingerprints
            )
            starts = concat_ranges(
                runs.firsts[is_candidate],
                (runs.ends - runs.firsts)[is_candidate] - width + 1,
            )
            fingerprint, checksum, doc_id = _sorted_distinct(
                hash_slices(hashes, starts, starts + width).view(np.int64),
                hash_slices(
                    words.hashes(seed=1), starts, starts + width, MIX_SECOND
                ).astype(np.int32),
                chunk["doc_id"].to_numpy()[words.text_at(starts)],
            )
            is_duplicate = ~changes(fingerprint, checksum)
            yield pa.record_batch(
                {
                    "fingerprint": fingerprint,
                    "check": checksum,
                    "doc_id": doc_id,
                    "settled": is_duplicate,
                }
            )

    occurrences = candidates.mapInArrow(
        emit_windows, "fingerprint long, check int, doc_id long, settled boolean"
    )
    by_hash = Window.partitionBy(
        "fingerprint", "check", when(col("settled"), col("doc_id"))
    )
    duplicates = occurrences.withColumn("first", F.min("doc_id").over(by_hash)).filter(
        "settled OR doc_id > first"
    )
    return duplicates.groupBy("doc_id").agg(collect_set("fingerprint").alias("windows"))


def _sorted_distinct(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns[::-1])
    order = order[changes(*(column[order] for column in columns))]
    return [column[order] for column in columns]


def _is_in_row_list(
    lists: pa.Array, row_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a mask indicating whether each value appears in its row's list."""
    salts = mix64(np.arange(len(lists), dtype=np.uint64)).view(np.int64)
    salted_items = (
        pc.list_flatten(lists).to_numpy()
        ^ salts[pc.list_parent_indices(lists).to_numpy()]
    )
    return pc.is_in(pa.array(values ^ salts[row_idx]), pa.array(salted_items)).to_numpy(
        zero_copy_only=False
    )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        hashes = words.hashes()
        starts = words.window_starts(width)
        runs = _find_anchor_runs(words, hashes, width)
        window_hashes = hash_slices(hashes, starts, starts + width).view(np.int64)
        is_duplicate_run = _is_in_row_list(
            chunk["repeated"], runs.rows, runs.fingerprints
        )
        starts = starts[
            _is_in_row_list(chunk["windows"], words.text_at(starts), window_hashes)
        ]
        is_removed = np.zeros(len(hashes), bool)
        is_removed[
            concat_ranges(
                runs.firsts[is_duplicate_run],
                (runs.ends - runs.firsts)[is_duplicate_run],
            )
        ] = True
        is_removed[concat_ranges(starts, np.full(len(starts), width))] = True

        removed_offsets = lengths_to_offsets(is_removed)[words.bounds]
        kept_words = to_lists(
            words.vocabulary.take(words.codes[~is_removed]).cast(pa.string()),
            words.bounds - removed_offsets,
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(removed_offsets),
                "text": pc.binary_join(kept_words, " "),
                "removed": _positions_to_spans(words, np.flatnonzero(is_removed)),
            }
        )


def _positions_to_spans(words: Words, positions: np.ndarray) -> pa.Array:
    """Group ascending word positions into contiguous spans for each text."""
    row_idx = words.text_at(positions)
    span_starts = np.flatnonzero(
        changes(row_idx, positions - np.arange(len(positions)))
    )
    fields = [
        positions[span_starts] - words.bounds[row_idx[span_starts]],
        np.diff(span_starts, append=len(positions)),
    ]
    spans = pa.StructArray.from_arrays(fields, ["first_word", "n_words"])
    return to_lists(spans, np.searchsorted(positions[span_starts], words.bounds))
