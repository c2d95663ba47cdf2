"""License detection by diagonal voting (Lipman and Pearson, Science 1985), using only DataFrame operations.

The word n-grams of each text are joined to the template n-grams by hash. Each match votes for a diagonal: its position
in the text minus its position in the template. An exact copy of a template puts all votes on one diagonal, while an
inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into a span. Each span
is then verified by the fraction of template words it matches.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.documents import select_keyed_texts
from tillhouse.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 4
# Maximum gap, in inserted or deleted words, between diagonals that are merged.
MAX_DRIFT_WORDS = 4


def find_license_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find all spans that match a license template, comparing words case-insensitively (ASCII only).

    Returns one row per span: ``doc_id``, ``label``, the ``template`` index, ``first_word``, ``n_words``, ``votes``,
    ``score`` (1 for an exact match) and the document's ``key``. Null ids are passed through, and duplicate rows are
    reported once. Null and empty texts have no spans. Long texts are not truncated. Other columns are ignored.
    """
    template_lengths = [
        len(re.findall(WORD_PATTERN, template.text)) for template in templates
    ]
    if not template_lengths or not all(template_lengths):
        raise ValueError("there must be templates, and each must have a word")
    # Short n-grams of common words match too often, so they are only used for templates shorter than NGRAM_SIZE.
    ngram_sizes = [
        NGRAM_SIZE if length >= NGRAM_SIZE else min(template_lengths)
        for length in template_lengths
    ]
    texts = select_keyed_texts(docs).select(
        "key", _extract_words("text").alias("words")
    )
    key_size_pairs = array(
        *(struct("key", lit(size).alias("size")) for size in sorted(set(ngram_sizes)))
    )
    ngrams = _grams(texts.select("words", inline(key_size_pairs)), max(ngram_sizes))
    hash_matches = ngrams.join(
        broadcast(_build_template_ngrams(docs.sparkSession, templates, ngram_sizes)),
        "hash",
    )
    # Compare the words before grouping; otherwise every vote would carry its full text into the aggregation.
    votes = hash_matches.filter(
        F.slice("words", col("position") + 1, F.size("gram")) == col("gram")
    )

    group_cols = ["key", "template", "label", "least_score", "template_words", "size"]
    diagonals = votes.groupBy(
        *group_cols, (col("position") - col("template_position")).alias("diagonal")
    ).agg(collect_set("template_position").alias("matched"))
    spans = _merge_adjacent_diagonals(diagonals, group_cols)
    matched_ranges = transform(
        "matched", lambda start: sequence(start, start + col("size") - 1)
    )
    score = F.size(array_distinct(flatten(matched_ranges))) / greatest(
        "template_words", "n_words"
    )
    scored = spans.withColumns({"votes": F.size("matched"), "score": score}).filter(
        "score >= least_score"
    )
    return scored.select(
        "key.doc_id",
        "label",
        "template",
        "first_word",
        "n_words",
        "votes",
        "score",
        "key",
    )


def build_license_report(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Aggregate ``find_license_spans`` per input row, with separate statistics for templates in ``base_templates``.

    Returns ``doc_id``, ``n_words``, the number of base spans (``n_base``), the start positions of the first and last
    base span (``first_word``, ``last_word``), ``base_labels`` and all ``labels`` as sorted comma-separated strings, and
    the highest ``score``. A text without spans, such as a null or empty one, has null positions, empty labels and a
    score of 0. Duplicate rows are each reported, null ids are passed through, and empty input gives empty output.
    """
    is_base = col("template").isin(
        [
            index
            for index, template in enumerate(templates)
            if template in base_templates
        ]
    )

    def concat_labels(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    spans = find_license_spans(docs, templates)
    span_stats = spans.groupBy("key").agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first_word"))).alias("first_word"),
        F.max(when(is_base, col("first_word"))).alias("last_word"),
        concat_labels(when(is_base, col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    report = (
        select_keyed_texts(docs)
        .select("key", "key.doc_id", n_words)
        .join(span_stats, "key", "left")
        .drop("key")
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _grams(df: DataFrame, max_ngram_size: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram of length ``size``, with its start ``position`` and ``hash``."""
    size, position = col("size"), col("position")
    last_start = F.size("words") - size
    exploded = df.withColumn(
        "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    ngram_words = (
        when(size > offset, get("words", position + offset))
        for offset in range(max_ngram_size)
    )
    return exploded.withColumn("hash", xxhash64(*ngram_words))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_sizes: list[int]
) -> DataFrame:
    """Build the n-gram lookup table. It has at most one row per template word, which bounds the broadcast size."""
    template_structs = (
        struct(
            *map(
                lit,
                (
                    index,
                    template.label,
                    template.text,
                    float(template.least_score),
                    size,
                ),
            )
        )
        for index, (template, size) in enumerate(zip(templates, ngram_sizes))
    )
    templates_df = spark.range(0, 1, 1, 1).select(inline(array(*template_structs)))
    templates_df = templates_df.toDF(
        "template", "label", "text", "least_score", "size"
    ).withColumn("words", _extract_words("text"))
    return _grams(templates_df, max(ngram_sizes)).select(
        "hash",
        "template",
        "label",
        "least_score",
        F.size("words").alias("template_words"),
        col("position").alias("template_position"),
        F.slice("words", col("position") + 1, col("size")).alias("gram"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge nearby diagonals into spans with their ``matched`` template positions.

    Diagonals of exact-match templates are never merged.
    """
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    max_drift = when(col("least_score") < 1, MAX_DRIFT_WORDS).otherwise(0)
    with_gap_flags = diagonals.withColumn(
        "apart", col("diagonal") - lag("diagonal").over(window) > max_drift
    )
    start = F.min(col("diagonal") + array_min("matched")).cast("long")
    end = F.max(col("diagonal") + array_max("matched") + col("size"))
    spans = with_gap_flags.withColumn("span", count_if("apart").over(window)).groupBy(
        *group_cols, "span"
    )
    return spans.agg(
        start.alias("first_word"),
        (end - start).alias("n_words"),
        array_distinct(flatten(collect_set("matched"))).alias("matched"),
    )
