"""Language identification for mixed-language text.

A word's script determines its candidate languages. A character n-gram naive Bayes model scores the word for each
candidate, and Viterbi decoding finds the best label sequence for the whole text, with a penalty per language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.documents import select_texts
from tillhouse.llm.ragged import (
    changes,
    iter_chunks,
    parent_row_indices,
    concat_ranges,
    row_sums,
    to_lists,
)
from tillhouse.llm.words import (
    Words,
    hash_char_ngrams,
    code_points,
    extract_normalized_words,
)

UNDETERMINED = "und"
GRAM_SIZES, GRAM_BITS = range(1, 5), 17
SMOOTHING = 1e-8
# In natural log units: the language switch penalty, and the cap on a single word's n-gram penalty for a language.
SWITCH_PENALTY, WORD_EVIDENCE = 12.0, 8.0
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
# Chunk size within a task, measured as bytes of text times number of languages.
CHUNK_CELLS = 2**24
# Number of extra starting positions (lanes) within a chunk's texts for the vectorized Viterbi passes.
LANES = 512

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)),
}
# Feature vector layout: n-gram hashes, then the known scripts, then one slot for all other scripts.
N_GRAMS = 2**GRAM_BITS
N_FEATURES = N_GRAMS + len(SCRIPTS) + 1

RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and a mask of allowed scripts, each with one column per entry in ``languages``.

    The model takes 0.5 MB per language, regardless of corpus size.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word per language: 0 for the best candidate, lower for other candidates, -inf for the rest."""
        ngrams = hash_char_ngrams(vocabulary, GRAM_SIZES, GRAM_BITS)
        scores = sum(
            row_sums(self.log_probabilities.take(hashes, 0), offsets)
            for hashes, offsets in ngrams
        ) / len(ngrams)
        is_candidate = self.candidates[_detect_scripts(vocabulary)]
        scores -= np.where(is_candidate, scores, -np.inf).max(1, keepdims=True)
        return np.where(is_candidate, np.maximum(scores, -WORD_EVIDENCE), -np.inf)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of all rows with a ``lang`` and a text containing letters.

    Duplicate rows are each counted. If there are no usable rows, the model's only language is ``und``.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((N_FEATURES, len(languages)))
    language_indices = pc.index_in(totals["lang"], pa.array(languages))
    counts[totals["feature"].to_numpy(), language_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(0), 1) for part in np.split(counts, [N_GRAMS])
    )
    candidates = script_freqs >= MIN_SCRIPT_SHARE
    candidates[~candidates.any(1)] = True
    return LanguageModel(
        languages, np.log(ngram_freqs + SMOOTHING).astype(np.float32), candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict the languages of each row, returning ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language with the most letters and ``score`` is its fraction of all letters. Words are runs of
    letters, and a span is a run of words in one language. Ties go to the language that sorts first. For a script that
    no language uses, all languages are candidates. Null texts and texts without letters get ``und`` with a score of 0.
    Long texts are not truncated. Predictions depend only on the text, so duplicate rows get identical results and null
    ids are passed through. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for chunk in iter_chunks(
            batches, size=CHUNK_CELLS // max(len(local_model.languages), 4)
        ):
            words = _extract_letter_words(chunk["text"])
            labels = viterbi(
                local_model.word_scores(words.vocabulary),
                words.codes,
                words.bounds,
                switch_penalty,
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]}
                | _summarize_predictions(words, labels, local_model.languages)
            )

    return select_texts(docs).mapInArrow(predict_batches, RESULT_SCHEMA)


def viterbi(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label on its text's best path, where ``scores[code]`` holds a word's score for every label.

    The forward and backward passes each run in parallel lanes, so one long text takes no more steps than short texts
    of the same total size. Lanes that start mid-text use a guessed state, which the preceding lane corrects until the
    two converge (Maleki, Musuvathi and Mytkowicz, PPoPP 2014). The result is identical to sequential decoding.
    """
    stride = len(codes) // LANES + 1
    n_lanes = -(-np.diff(offsets) // stride)
    first_positions = np.repeat(offsets[:-1], n_lanes)
    last_positions = np.repeat(offsets[1:] - 1, n_lanes)
    lane_offsets = stride * concat_ranges(np.zeros_like(n_lanes), n_lanes)

    def forward_step(prev_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        path_scores = np.maximum(prev_scores, -penalty) + scores.take(
            codes[positions], 0
        )
        return path_scores - np.maximum.reduce(path_scores, 1, keepdims=True)

    # Score of each label's best path relative to the overall best path, after each word.
    relative_scores = np.full(
        (len(codes), scores.shape[1]), np.nan, np.result_type(scores, np.float32)
    )
    _sweep(
        relative_scores,
        first_positions + lane_offsets,
        last_positions,
        1,
        np.zeros_like(relative_scores[first_positions]),
        forward_step,
    )
    best_labels = relative_scores.argmax(1)
    keeps_label = relative_scores >= -penalty

    def backward_step(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(
            keeps_label[positions, next_labels], next_labels, best_labels[positions]
        )

    labels = np.full(len(codes), -1)
    _sweep(
        labels,
        last_positions - lane_offsets,
        first_positions,
        -1,
        best_labels[last_positions - lane_offsets],
        backward_step,
    )
    return labels


def _sweep(
    states: np.ndarray,
    positions: np.ndarray,
    end_positions: np.ndarray,
    step: int,
    latest: np.ndarray,
    transition: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Fill ``states`` in parallel lanes. A lane stops at its end position or once it matches the stored state."""
    while len(positions):
        latest = transition(latest, positions)
        is_active = (positions != end_positions) & (
            latest != states[positions]
        ).reshape(len(positions), -1).any(1)
        states[positions] = latest
        positions = positions[is_active] + step
        end_positions = end_positions[is_active]
        latest = latest.compress(is_active, 0)


def _extract_letter_words(texts: pa.Array) -> Words:
    """Extract normalized words made of letters and combining marks. A text without letters has no words."""
    return extract_normalized_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), r"\pL\pM"
    )


def _detect_scripts(vocabulary: pa.Array) -> np.ndarray:
    """Return the script index of each word's first character."""
    first_code_points, _ = code_points(
        pc.utf8_rpad(pc.utf8_slice_codeunits(vocabulary, 0, 1), 1)
    )
    scripts = np.full(len(first_code_points), len(SCRIPTS))
    for script_index, blocks in enumerate(SCRIPTS.values()):
        for first, last in blocks:
            scripts[(first_code_points >= first) & (first_code_points <= last)] = (
                script_index
            )
    return scripts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(N_FEATURES))
    for chunk in iter_chunks(batches):
        for language in chunk["lang"].unique().to_pylist():
            words = _extract_letter_words(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            totals[language] += np.bincount(
                N_GRAMS + _detect_scripts(words.vocabulary), word_counts, N_FEATURES
            )
            for hashes, offsets in hash_char_ngrams(
                words.vocabulary, GRAM_SIZES, GRAM_BITS
            ):
                totals[language] += np.bincount(
                    hashes, np.repeat(word_counts, np.diff(offsets)), N_FEATURES
                )
    for language, counts in totals.items():
        feature_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_indices)),
                "feature": feature_indices,
                "n": counts[feature_indices],
            }
        )


def _summarize_predictions(
    words: Words, labels: np.ndarray, languages: list[str]
) -> dict[str, pa.Array]:
    label_names = pa.array([*languages, UNDETERMINED])
    text_indices = parent_row_indices(words.counts)
    n_texts = len(words.counts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    letter_counts = np.bincount(
        text_indices * len(languages) + labels, word_lengths, n_texts * len(languages)
    ).reshape(n_texts, -1)
    span_starts = np.flatnonzero(changes(text_indices, labels))
    fields = [
        label_names.take(labels[span_starts]),
        span_starts - words.bounds[text_indices[span_starts]],
        np.diff(span_starts, append=len(labels)),
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
    return {
        "lang_pred": label_names.take(
            np.where(words.counts > 0, letter_counts.argmax(1), len(languages))
        ),
        "score": letter_counts.max(1) / np.maximum(letter_counts.sum(1), 1),
        "spans": to_lists(spans, np.searchsorted(span_starts, words.bounds)),
    }
