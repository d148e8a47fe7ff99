"""Tests for language identification: held-out accuracy and edge cases."""

import zlib

import pytest

from depthline.llm.language import fit_dictionaries, identify_languages
from depthline.llm.queries import document_languages
from tests.llm.support import (
    make_documents,
    physical_plan,
    random_text,
    collect_tuples,
    read_shared_table,
)
from tests.support import data_dir

FIRST = random_text(1, 250, "abcdefgh")
SECOND = random_text(2, 250, "ĉĝĥĵŝŭqx")


def two_languages(spark):
    return fit_dictionaries(
        make_documents(spark, [(1, FIRST, "aa"), (2, SECOND, "bb")])
    )


def test_identifies_language_of_held_out_documents(spark):
    predictions_pdf = document_languages(spark, data_dir("sf0.01")).toPandas()
    labeled_pdf = predictions_pdf.merge(
        read_shared_table("sf0.01", "documents"), on="doc_id", validate="1:1"
    )
    assert list(labeled_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labeled_pdf.doc_id
    ]
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97
    assert held_out_pdf.rejected.mean() < 0.05
    assert labeled_pdf.score.between(0, 1).all()


def test_handles_edge_cases(spark):
    texts = [None, "", "12 !? ²", FIRST.upper(), FIRST + " " + (SECOND + " ") * 1500]
    rows = [*enumerate(texts), (None, SECOND, "aa"), (None, SECOND, "aa")]
    predictions_df = identify_languages(
        make_documents(spark, rows, "score", "margin"), two_languages(spark)
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "rejected") == [
        *((n, "und", True) for n in range(3)),
        (3, "aa", False),
        (4, "bb", False),
        *[(None, "bb", False)] * 2,
    ]
    assert predictions_df.columns.count("score") == 1
    assert physical_plan(predictions_df.where("rejected")).count("ArrowEvalPython") == 1


def test_tie_is_broken_alphabetically_and_rejected(spark):
    docs_df = make_documents(spark, [(1, FIRST, "zz"), (2, FIRST, "aa")])
    predictions_df = identify_languages(docs_df, fit_dictionaries(docs_df))
    assert (
        collect_tuples(predictions_df, "lang_pred", "score", "rejected")
        == [("aa", 0.0, True)] * 2
    )


def test_fit_ignores_duplicates_and_unlabeled_rows(spark):
    rows = [(1, FIRST, "aa")] * 50 + [
        (2, SECOND, "bb"),
        (3, "words", None),
        (4, None, "cc"),
    ]
    assert fit_dictionaries(
        make_documents(spark, rows, "draw", "excerpt")
    ) == two_languages(spark)


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs_df = make_documents(
        spark, [(n, random_text(n, 5), f"label {n % 4}") for n in range(80)]
    )
    assert len(fit_dictionaries(docs_df, excerpts=2, max_languages=4)) == 4
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_dictionaries(docs_df, excerpts=2, max_languages=3)


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    assert fit_dictionaries(empty_df) == {}
    assert identify_languages(empty_df, {}).count() == 0
    assert (
        identify_languages(make_documents(spark, [(1, FIRST)]), {}).first().lang_pred
        == "und"
    )
