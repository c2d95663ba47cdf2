"""A bag-of-subwords toxicity classifier (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

A word vector is the sum of the word's character n-gram embeddings, so an unseen misspelling shares most of its vector
with the original word. A text vector is the mean of its word vectors, and a linear softmax layer maps it to a
probability. The embeddings and the softmax layer are trained jointly in numpy.

Spark counts the n-grams in the training examples and selects the most informative ones; all others get the zero vector.
The data collected for training is thus at most ``max_examples`` by ``max_grams`` values, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, log, when, xxhash64

from tillhouse.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    select_texts,
    exclude_documents,
)
from tillhouse.llm.ragged import (
    lengths_to_offsets,
    iter_chunks,
    parent_row_indices,
    concat_ranges,
    row_sums,
    to_lists,
)
from tillhouse.llm.words import Words, hash_char_ngrams, extract_normalized_words
from tillhouse.storage.scratch import materialize_with_metrics

GRAM_SIZES, GRAM_BITS = range(3, 8), 22
# Smoothing term added to each text's word count, so that a single word cannot dominate a very short text.
NEUTRAL_WORDS = 10
THRESHOLD = 0.5
# Frequency thresholds for an n-gram in a text: (minimum occurrences, minimum occurrences per word). A stem that
# occasionally appears in clean texts is still discriminative at the higher levels.
LEVELS = ((1, 0.001), (2, 0.005), (3, 0.01))
# Chunks of examples are kept small because each word expands to about twenty n-grams.
EXAMPLE_CHUNK_BYTES = 2**18
# A task aggregates and flushes its buffered n-grams once the buffer exceeds this size.
MAX_TALLY_SIZE = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    """Sample and vocabulary size limits, and optimiser settings (full-batch Adam)."""

    max_examples: int = 20_000
    max_grams: int = 2_048
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams (``grams``), their ``embeddings``, and the softmax weights for the clean and toxic classes."""

    grams: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # Averaging commutes with the linear layer, so project each embedding to a scalar first.
        margins = np.zeros(2**GRAM_BITS, np.float32)
        margins[self.grams] = self.embeddings @ _margin(self.output)
        words = extract_normalized_words(texts)
        ngrams = hash_char_ngrams(words.vocabulary, GRAM_SIZES, GRAM_BITS)
        word_margins = sum(
            row_sums(margins[hashes].astype(np.float64), offsets)
            for hashes, offsets in ngrams
        )
        text_margins = row_sums(word_margins[words.codes], words.bounds) / (
            words.counts + NEUTRAL_WORDS
        )
        return _softmax(text_margins + _margin(self.bias))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in the ``toxic`` column of ``labels``.

    The training sample is the ``max_examples`` labelled ids with the smallest hashes. Null ids and labels are skipped.
    Ids are deduplicated: an id is toxic if any of its labels is, and its lexicographically greatest text is used. With
    no examples, the model classifies everything as clean.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
    examples = (
        select_texts(docs).join(broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
    )
    examples, (n_clean, n_toxic) = materialize_with_metrics(
        examples.agg(F.max("text").alias("text")),
        count_if(~col("toxic")),
        count_if("toxic"),
    )
    ngrams, evidence = _select_toxic_ngrams(
        examples, n_clean, n_toxic, config.max_grams
    )
    return _fit(
        _build_ngram_bags(examples, ngrams).toArrow().sort_by("doc_id"),
        ngrams,
        evidence,
        config,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 at or above the threshold) and ``key`` for each row.

    Scores depend only on the text, so duplicate rows score the same and null ids pass through. Null or empty text is
    scored as having no known n-grams. Long text is not truncated, other columns are ignored, and input may be empty.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"key": chunk["key"], "score": model.probabilities(chunk["text"])}
            )

    scored = select_keyed_texts(docs).mapInArrow(
        score_batches, f"key {KEY_TYPE}, score double"
    )
    return scored.select(
        "key.doc_id",
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "key",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, preserving all columns and duplicates."""
    return exclude_documents(
        docs, score_toxicity(docs, model, threshold).filter("predicted = 1")
    )


def _count_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram hash and count of each distinct (text, n-gram) pair, sorted by text index."""
    vocab_size = len(words.vocabulary)
    pairs, word_counts = np.unique(
        parent_row_indices(words.counts) * vocab_size + words.codes, return_counts=True
    )
    text_indices, codes = np.divmod(pairs, max(vocab_size, 1))
    packed_keys, counts = [], []
    for hashes, offsets in hash_char_ngrams(words.vocabulary, GRAM_SIZES, GRAM_BITS):
        lengths = np.diff(offsets)[codes]
        packed_keys.append(
            np.repeat(text_indices << GRAM_BITS, lengths)
            | hashes[concat_ranges(offsets[codes], lengths)]
        )
        counts.append(np.repeat(word_counts, lengths))
    packed_keys, counts = np.unique(
        np.repeat(np.concatenate(packed_keys), np.concatenate(counts)),
        return_counts=True,
    )
    return *np.divmod(packed_keys, 2**GRAM_BITS), counts


def _select_toxic_ngrams(
    examples: DataFrame, n_clean: int, n_toxic: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams overrepresented in toxic examples, and their G statistics summed over ``LEVELS``."""
    shape = (2**GRAM_BITS, len(LEVELS), 2)

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        flat_indices, n_texts = np.unique(np.concatenate(buffer), return_counts=True)
        ngram, level, label = np.unravel_index(flat_indices, shape)
        return pa.record_batch(
            {
                "gram": ngram,
                "level": level,
                "clean": n_texts * (1 - label),
                "toxic": n_texts * label,
            }
        )

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches, size=EXAMPLE_CHUNK_BYTES):
            words = extract_normalized_words(chunk["text"])
            text_indices, ngrams, counts = _count_ngrams(words)
            frequencies = counts / (words.counts[text_indices] + NEUTRAL_WORDS)
            labels = chunk["toxic"].cast(pa.int8()).to_numpy()[text_indices]
            for level, (min_count, min_frequency) in enumerate(LEVELS):
                mask = (counts >= min_count) & (frequencies >= min_frequency)
                buffer.append(
                    np.ravel_multi_index(
                        (ngrams[mask], level, labels[mask]), shape
                    ).astype(np.int32)
                )
            if sum(map(len, buffer)) > MAX_TALLY_SIZE:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    counts = examples.mapInArrow(
        count_doc_frequencies, "gram long, level long, clean long, toxic long"
    ).groupBy("gram", "level")
    clean, toxic = F.sum("clean"), F.sum("toxic")
    alt_log_likelihood = _log_likelihood(clean, n_clean) + _log_likelihood(
        toxic, n_toxic
    )
    g_stat = 2 * (
        alt_log_likelihood - _log_likelihood(clean + toxic, n_clean + n_toxic)
    )
    by_level = counts.agg(
        when(toxic * n_clean > clean * n_toxic, g_stat)
        .cast("decimal(18,6)")
        .alias("evidence")
    )
    by_ngram = (
        by_level.dropna()
        .groupBy("gram")
        .agg(F.sum("evidence").cast("double").alias("evidence"))
    )
    top_ngrams = by_ngram.orderBy(desc("evidence"), "gram").limit(top_k).toArrow()
    return top_ngrams["gram"].to_numpy(), top_ngrams["evidence"].to_numpy()


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the maximum-likelihood rate."""
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _build_ngram_bags(examples: DataFrame, ngrams: np.ndarray) -> DataFrame:
    """Encode each example as a sparse vector: indices into ``ngrams`` (``places``) and counts per word (``shares``)."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_to_index = np.full(2**GRAM_BITS, -1, np.int32)
        hash_to_index[ngrams] = np.arange(len(ngrams))
        for chunk in iter_chunks(batches, size=EXAMPLE_CHUNK_BYTES):
            words = extract_normalized_words(chunk["text"])
            text_indices, hashes, counts = _count_ngrams(words)
            in_vocab = np.flatnonzero(hash_to_index[hashes] >= 0)
            text_indices = text_indices[in_vocab]
            ngram_indices = hash_to_index[hashes[in_vocab]]
            frequencies = counts[in_vocab] / (
                words.counts[text_indices] + NEUTRAL_WORDS
            )
            offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "toxic": chunk["toxic"],
                    "places": to_lists(ngram_indices, offsets),
                    "shares": to_lists(frequencies.astype(np.float32), offsets),
                }
            )

    return examples.mapInArrow(
        vectorize_batches,
        "doc_id long, toxic boolean, places array<int>, shares array<float>",
    )


def _fit(
    features: pa.Table, ngrams: np.ndarray, evidence: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimise the cross-entropy loss. Embeddings of n-grams with weaker evidence get a lower learning rate."""
    labels = features["toxic"].to_numpy().astype(np.float64)
    indices, frequencies = (
        pc.list_flatten(features[name]).to_numpy() for name in ("places", "shares")
    )
    lengths = pc.list_value_length(features["places"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    indices = indices.astype(np.intp)

    embeddings = np.zeros((len(ngrams), config.dimensions))
    output = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    bias = np.log([len(labels) - labels.sum() + 1, labels.sum() + 0.5])
    weights = (embeddings, output, bias)
    lr_scales = ((evidence[:, None] / evidence.max(initial=1e-9)) ** 2, 1, 1)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    signs = np.array([-1.0, 1.0])

    for step in range(1, config.steps + 1):
        margins = row_sums(
            (embeddings @ _margin(output))[indices] * frequencies, offsets
        ) + _margin(bias)
        errors = (_softmax(margins) - labels) / max(len(labels), 1)
        ngram_grads = np.outer(
            np.bincount(indices, np.repeat(errors, lengths) * frequencies, len(ngrams)),
            signs,
        )
        gradients = (
            ngram_grads @ output.T,
            embeddings.T @ ngram_grads,
            errors.sum() * signs,
        )
        for weight, gradient, m, v, lr_scale in zip(
            weights, gradients, first_moments, second_moments, lr_scales
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
            weight -= (
                config.learning_rate
                * (1 - (step - 1) / config.steps)
                * lr_scale
                * direction
            )
    return ToxicityModel(ngrams, embeddings, output, bias)


def _margin(class_values: np.ndarray) -> np.ndarray:
    return class_values[..., 1] - class_values[..., 0]


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a two-class softmax, given the difference between the logits."""
    return np.exp(-np.logaddexp(0, -margins))
