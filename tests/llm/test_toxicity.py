"""Test toxicity features against hand-computed values and the model on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from depthline.llm.queries import toxicity_scores
from depthline.llm.toxicity import fit_toxicity, score_toxicity
from depthline.llm.toxicity_features import Lexicon, dense_features, distinct_terms
from tests.llm.support import (
    make_documents,
    random_text,
    collect_tuples,
    read_shared_table,
    table,
)
from tests.support import data_dir


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def test_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = pa.array(
        ["YOU are an 1d10t, a m0r0n!! you", "idiot", "", "zorblax zorblax zorblum"]
    )
    lexicon = Lexicon(
        pa.array(["zorblax", "zorbl*"]), np.array([[0.0, 2.0], [0.0, 3.0]])
    )
    features = dense_features(texts, np.array([1, 1, 1, 1]), lexicon)
    assert features["seed_count"].tolist() == [1, 1, 0, 0]
    assert features["second_person_proximity"].tolist() == [1, 0, 0, 0]
    for name in ("capitals_rate", "obfuscation_rate"):
        assert features[name].tolist() == [1 / 7, 0, 0, 0]
    assert features["exclamation_rate"][0] == 2 / 7
    assert (features["word_density"][3], features["word_top_3"][3]) == (4 / 3, 2)
    assert features["stem_density"][3] == 3
    assert not dense_features(texts, np.zeros(4, int), lexicon)["word_density"].any()
    assert set(distinct_terms(texts)[3].as_py()) == {"zorblax", "zorblum", "zorbl*"}


def test_model_predicts_held_out_labels(spark):
    scores_pdf = toxicity_scores(spark, data_dir("sf0.1")).toPandas()
    assert len(scores_pdf) == len(read_shared_table("sf0.1", "documents"))
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_shared_table("sf0.1", "labels"), on="doc_id"
    )
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.85
    assert holdout_pdf.toxic[holdout_pdf.predicted == 1].mean() > 0.9
    assert holdout_pdf.score.mean() == pytest.approx(holdout_pdf.toxic.mean(), abs=0.02)


def test_detects_learned_term_on_edge_cases(spark):
    rows = [(n, random_text(n, 30) + " grumk" * (n % 4 == 0)) for n in range(200)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (500, 0),
    ]
    train_df = make_documents(spark, [*rows, *rows[:5], (500, None)], "label", "fold")
    model = fit_toxicity(train_df, labels(spark, label_rows), rounds=3)
    assert "grumk" in model.lexicon

    texts = [
        None,
        "",
        random_text(999, 30),
        "word " * 600_000,
        random_text(998, 30) + " GRUMK!",
    ]
    docs_df = make_documents(spark, [*enumerate(texts), (None, texts[4])], "toxicity")
    scores = [
        score
        for _, score in collect_tuples(
            score_toxicity(docs_df, model), "doc_id", "toxicity"
        )
    ]
    assert (
        scores[0] == scores[1]
        and max(scores[:4]) < 0.1
        and scores[4] == scores[5] > 0.9
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, expected):
    docs_df = make_documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs_df, labels(spark, marks))
    assert (
        collect_tuples(score_toxicity(docs_df, model), "toxicity") == [(expected,)] * 2
    )
    assert score_toxicity(make_documents(spark, []), model).count() == 0
