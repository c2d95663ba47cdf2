"""Test the pipeline stage by stage and end to end, on a corpus seeded with one case per stage."""

import pytest

import corpus_pipeline
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    sort_rows,
    generate_words,
    text,
    replace_words,
)
from tests.llm.test_toxicity import TRAINING_EXAMPLES, INSULTS, LABELS, generate_comment
from tillhouse.llm.documents import materialize_as_parquet

RETAINED_ROWS = [
    (None, text("nameless", 40)),
    (1, text("near", 80)),
    (5, text("copied", 40)),
    (7, None),
    (8, " "),
    (9, text("repeated", 40)),
    (10, LONG_TEXT[:5_000] * 450),
]
REMOVED_ROWS_BY_STAGE = {
    "toxicity": [(3, generate_comment(900, INSULTS))] * 2,
    "exact_dedup": [(4, text("copied", 40)), (6, ""), (9, text("repeated", 40))],
    "near_dedup": [(2, replace_words(generate_words("near", 80), 40))],
    "decontamination": [
        (11, f"{text('before', 30)} {replace_words(generate_words('item', 20), 10)}")
    ],
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TRAINING_EXAMPLES).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", LABELS).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(
        spark, "item_id long, text string", [(0, text("item", 20))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_preserves_the_rest(spark, corpus_dir):
    pending_removals = dict(REMOVED_ROWS_BY_STAGE)
    docs = documents(spark, sum(pending_removals.values(), RETAINED_ROWS))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, corpus_dir))
        del pending_removals[name]
        assert_same_rows(
            docs, documents(spark, sum(pending_removals.values(), RETAINED_ROWS))
        )
    assert collect_sorted_rows(
        packing_stage(spark, docs, corpus_dir).filter("start = 0"), "doc_id"
    ) == sort_rows(row[:1] for row in RETAINED_ROWS)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


def test_run_packs_exactly_the_clean_documents(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted_rows(pieces.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, toxic in LABELS if not toxic
    ]
