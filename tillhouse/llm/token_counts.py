"""Token statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length, at most sqrt(2n) + 1 rows for n tokens.
Suffix sums over those rows give totals, quantiles and context-limit statistics without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    shiftright,
    when,
)

from tillhouse.llm.documents import select_texts
from tillhouse.llm.tokenizing import tokenize
from tillhouse.storage.scratch import materialize

# Suffix sums are partitioned into bands of 2 ** BAND_BITS lengths, so only the band totals go through a single task.
BAND_BITS = 8


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with its count ``n_docs`` and these aggregates:

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length;
    - ``total_docs``, ``total_tokens``: document and token counts for the whole corpus;
    - ``quantile``: the fraction of documents of at most this length;
    - ``truncated_tokens``: the number of tokens remaining if every document is truncated to this length.

    All rows are counted, including duplicates and rows with a null ``doc_id``. Null or empty text has length 0, and
    long texts are counted in full. Other columns are ignored, and empty input produces an empty histogram.
    """
    counts = (
        tokenize(select_texts(docs), tokenizer_path)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    sums = _suffix_sums(materialize(counts))
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "total_docs",
        "total_tokens",
        (_docs_at_most() / col("total_docs")).alias("quantile"),
        (col("total_tokens") - _excess_tokens(col("n_tokens"))).alias(
            "truncated_tokens"
        ),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents exceeding each ``context_limit``, and the tokens kept and lost by truncating to it."""
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    exceeds_limit = col("n_tokens") > limit
    lost_tokens = F.max(when(exceeds_limit, _excess_tokens(limit)).otherwise(0))
    return exploded.groupBy("context_limit").agg(
        F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias(
            "truncated_docs"
        ),
        (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability ``share`` in [0, 1], the smallest ``n_tokens`` covering that fraction of documents."""
    exact_probabilities = array(
        *(lit(Decimal(str(probability))) for probability in probabilities)
    )
    exploded = histogram.withColumn("share", explode(exact_probabilities))
    exploded = exploded.filter(_docs_at_most() >= col("share") * col("total_docs"))
    return exploded.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def _suffix_sums(counts: DataFrame) -> DataFrame:
    measures = {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}
    banded_counts = counts.withColumns(
        measures | {"band": shiftright("n_tokens", BAND_BITS)}
    )
    descending_window = Window.orderBy(desc("band"))
    global_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded_counts.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    band_totals = band_totals.select(
        "band",
        *(
            (F.sum(name).over(descending_window) - col(name)).alias(f"{name}_above")
            for name in measures
        ),
        *(F.sum(name).over(global_window).alias(f"total_{name}") for name in measures),
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    sums = {
        f"{name}_at_least": col(f"{name}_above") + F.sum(name).over(band_window)
        for name in measures
    }
    return banded_counts.join(band_totals, "band").withColumns(sums)


def _docs_at_most() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")


def _excess_tokens(limit: Column) -> Column:
    """Count the tokens beyond ``limit`` in documents of at least the current row's length."""
    return col("tokens_at_least") - limit * col("docs_at_least")
