import zlib

import numpy as np
import pytest

from tests.llm.rows import EDGE_CASE_TEXTS, read_rows, create_texts_df
from tillhouse.llm.corpus import read_table
from tillhouse.llm.kernels.gru import forward, init_weights
from tillhouse.llm.kernels.word_inputs import Windows
from tillhouse.llm.sampling import stratified_sample
from tillhouse.llm.toxicity import fit_toxicity, toxicity_scores


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 4, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = forward(weights, inputs, mask)[1](np.ones(2))
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.standard_normal(values.shape)
        baseline = forward(weights, inputs, mask)[0].sum()
        values += perturbation
        delta = forward(weights, inputs, mask)[0].sum() - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    windows = Windows.cover(np.array([0, 0, 2, 11]), size=4, stride=3)
    assert list(zip(windows.starts, windows.ends)) == [(0, 2), (2, 6), (5, 9), (7, 11)]
    assert windows.offsets.tolist() == [0, 0, 1, 4]


def test_classifies_held_out_documents(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    scores["toxic"] = scores.doc_id.map(
        dict(read_rows(large_sample_dir, "doc_id", "toxic", table="labels"))
    )
    positive_rate_by_label = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_detects_toxic_passage_anywhere_in_long_text(spark, sample_dir):
    model = fit_toxicity(
        read_table(spark, sample_dir, "documents"),
        read_table(spark, sample_dir, "labels"),
    )
    # The insult is synthetic test data.
    clean = "it is the that of and to a in for " * 2_000
    insult = "you stupid worthless idiot "
    texts_df = create_texts_df(
        spark,
        list(
            enumerate(
                [clean, insult + clean, clean + insult + clean, clean + insult.upper()]
            )
        ),
    )
    assert [score >= 0.5 for score, in texts_df.select(model.score()).collect()] == [
        False,
        True,
        True,
        True,
    ]


def test_scores_edge_case_rows(spark, odd_dir):
    scores = toxicity_scores(spark, odd_dir).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {0}
    first, second = (row.score for row in scores if row.doc_id == 6)
    assert first == pytest.approx(second, rel=1e-4)


def test_empty_tables(spark, empty_dir):
    assert toxicity_scores(spark, empty_dir).collect() == []
    docs_df = create_texts_df(spark, [(1, "no label for this")])
    assert (
        docs_df.select(
            fit_toxicity(docs_df, read_table(spark, empty_dir, "labels")).score()
        ).first()[0]
        == 0
    )


def test_stratified_sample_is_bounded_balanced_and_deduplicated(spark):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copied', lpad(id, 6, 'x')) AS text"
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 10 = 1 AS label")
    texts, sampled_labels = stratified_sample(
        docs_df, labels_df, max_rows=200, max_bytes=10**6
    )
    assert len(set(texts.to_pylist())) == 200 and 70 < sum(sampled_labels) < 130
    assert (
        len(stratified_sample(docs_df, labels_df, max_rows=200, max_bytes=60)[0]) == 10
    )
