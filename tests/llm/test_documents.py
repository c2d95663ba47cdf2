"""Test repartitioning of documents whose file layout would otherwise limit them to a single task."""

from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text
from tillhouse.llm.documents import repartition_if_needed, materialize_as_parquet

ROWS = [*EDGE_CASE_ROWS, *((doc_id, text(doc_id, 5)) for doc_id in range(100))]


def test_repartitions_single_row_group_across_all_cores(spark):
    docs = materialize_as_parquet(documents(spark, ROWS, partitions=1))
    repartitioned_df = repartition_if_needed(docs)
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert_same_rows(repartitioned_df, docs)


def test_skips_repartition_when_input_has_enough_files(spark):
    docs = materialize_as_parquet(
        documents(spark, ROWS, partitions=spark.sparkContext.defaultParallelism)
    )
    assert repartition_if_needed(docs) is docs


def test_empty_input_returns_no_rows(spark):
    assert repartition_if_needed(materialize_as_parquet(documents(spark, []))).isEmpty()
