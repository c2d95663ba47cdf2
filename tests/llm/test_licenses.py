"""Test license detection on exact phrases and reworded notices."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, documents, generate_words, text, replace_words
from tillhouse.llm.license_templates import NOTICES, LicenseTemplate
from tillhouse.llm.licenses import build_license_report, find_license_spans

NO_LICENSE_MATCH = (0, None, None, "", "", 0.0)


def test_matches_phrases_on_consecutive_words(spark):
    expected = {
        "MIT_License, cc-BY cc by-NC": (
            7,
            3,
            0,
            4,
            "cc-by,mit",
            "cc-by,cc-by-nc,mit",
            1.0,
        ),
        "the GNU\ngeneral  public [license]": (5, 1, 1, 1, "gpl", "gpl", 1.0),
        "GNU Lesser General Public License": (5, 0, None, None, "", "lgpl", 1.0),
        "gnu general public": (3, *NO_LICENSE_MATCH),
        "permit license, apache licenses, mit 2 license": (7, *NO_LICENSE_MATCH),
        "MİT license, mit\u00a0license, émit license": (5, *NO_LICENSE_MATCH),
    }
    report = build_license_report(documents(spark, enumerate(expected)))
    assert collect_sorted_rows(report) == [
        (doc_id, *row) for doc_id, row in enumerate(expected.values())
    ]


def test_merges_nearby_diagonals_into_one_verified_span(spark):
    words = generate_words("notice", 40)
    texts = [
        f"{text(0, 3)} {' '.join(words)} {' '.join(words)}",
        " ".join([*words[:14], "two", "more", *words[14:27], *words[28:]]),
        replace_words(words, 20),
        " ".join(words[:20]),
        " ".join([*words[:20], *generate_words("far apart", 9), *words[20:]]),
    ]
    spans = find_license_spans(
        documents(spark, enumerate(texts)),
        [LicenseTemplate("own", " ".join(words), 0.6)],
    )
    assert collect_sorted_rows(spans, "doc_id", "first_word", "n_words", "score") == [
        (0, 3, 40, 1.0),
        (0, 43, 40, 1.0),
        (1, 0, 41, 39 / 41),
        (2, 0, 40, 39 / 40),
    ]


def test_labels_reworded_notice_without_base_phrase(spark):
    [notice] = [template.text for template in NOTICES if template.label == "mit"]
    report = build_license_report(
        documents(spark, [(1, notice.replace("any person", "anyone"))])
    ).first()
    assert (report.n_base, report.base_labels, report.labels) == (
        0,
        "",
        "mit",
    ) and 0.9 < report.score < 1


def test_verification_rejects_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column, *other_columns: length(column).cast("long")
    )
    assert collect_sorted_rows(
        find_license_spans(documents(spark, [(1, "big license"), (2, "mit license")])),
        "doc_id",
    ) == [(2,)]


def test_handles_edge_cases_and_match_at_end_of_long_text(spark):
    rows = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        (3, "cc by"),
        (3, "cc by"),
        (3, "cc"),
        (4, f"{LONG_TEXT} cc by"),
    ]
    cc_by_match = ("cc-by", "cc-by", 1.0)
    assert collect_sorted_rows(build_license_report(documents(spark, rows))) == [
        (None, 2, 1, 0, 0, *cc_by_match),
        (1, 0, *NO_LICENSE_MATCH),
        (2, 0, *NO_LICENSE_MATCH),
        (3, 1, *NO_LICENSE_MATCH),
        *[(3, 2, 1, 0, 0, *cc_by_match)] * 2,
        (4, 360_002, 1, 360_000, 360_000, *cc_by_match),
    ]


def test_counts_all_phrase_matches_in_long_text(spark):
    assert collect_sorted_rows(
        build_license_report(documents(spark, [(1, "so CC BY " * 100_000)])), "n_base"
    ) == [(100_000,)]


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert build_license_report(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="must have a word"):
        find_license_spans(documents(spark, []), [LicenseTemplate("blank", "...")])
