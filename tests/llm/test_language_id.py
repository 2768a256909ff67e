import zlib

import numpy as np
import pytest

from tests.llm.rows import EDGE_CASE_TEXTS, generate_text, read_rows, create_texts_df
from tillhouse.llm.kernels.ftrl import (
    FollowTheRegularisedLeader,
    fit_temperature,
    softmax,
)
from tillhouse.llm.language_id import fit_language_identifier, identified_languages


def test_l1_penalty_keeps_only_informative_features():
    rng = np.random.default_rng(0)
    learner = FollowTheRegularisedLeader(200, 3, l1=1.5, l2=0.1)
    for label in rng.integers(3, size=300):
        learner.learn(
            np.array([label, rng.integers(3, 200)]), np.ones(2, np.float32), label
        )
    weights = learner.weights()
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5_000, 4))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = identified_languages(spark, sample_dir).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    eval_set = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    is_correct = eval_set.lang_pred == eval_set.doc_id.map(
        dict(read_rows(sample_dir, "doc_id", "lang"))
    )
    assert (
        len(eval_set) > 280
        and is_correct.mean() > 0.97
        and eval_set.score.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    )


def test_prediction_uses_full_text(spark):
    greek = ("κα", "λο", "μι", "τεν", "συ", "ρα")
    rows = [(n, generate_text(n, 40), "aa") for n in range(20)] + [
        (20 + n, generate_text(n, 40, greek), "bb") for n in range(20)
    ]
    model = fit_language_identifier(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    mixed_docs = create_texts_df(
        spark, [(1, "kalo " * 500 + generate_text(99, 90_000, greek))]
    )
    assert mixed_docs.select(model.identify()["lang_pred"]).first()[0] == "bb"


def test_returns_predictions_for_edge_case_rows(spark, odd_dir):
    predictions = identified_languages(spark, odd_dir).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(1, 0), (2, 0), (3, 0), (10, 0)}
    assert len({row for row in predictions if row.doc_id == 6}) == 1


def test_handles_empty_or_unlabelled_training_data(spark, empty_dir):
    assert identified_languages(spark, empty_dir).collect() == []
    docs = spark.createDataFrame(
        [(1, "some text", None)], "doc_id long, text string, lang string"
    )
    assert docs.select(fit_language_identifier(docs).identify()).first()[0] == (
        "und",
        0,
    )
