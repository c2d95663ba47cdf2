"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last filter their input
and leave every column unchanged, including extra columns and null values. Null text is treated as empty, long text is
never truncated, a null ``doc_id`` sorts first, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import materialize_as_parquet
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import read_corpus_table, pack_for_training, toxicity_model
from tillhouse.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the corpus labels. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including empty texts and duplicate rows, keeping one row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group. Blank texts are never grouped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the pieces with their token IDs."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    df = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize_as_parquet(stage(spark, df, sf_dir))
    return df
