import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.rows import reference_tokenize, read_rows, create_texts_df
from tillhouse.llm.class_lm import class_model_scores, fit_class_model, score_texts
from tillhouse.llm.kernels.exchange import (
    count_class_bigrams,
    exchange_classes,
    witten_bell,
)


def log_likelihood(bigrams: np.ndarray, assignment: np.ndarray) -> float:
    joint = count_class_bigrams(bigrams, assignment, 4)
    expected = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return (joint[joint > 0] * np.log(joint[joint > 0] / expected[joint > 0])).sum()


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).integers(12, size=300)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    assignment = exchange_classes(bigrams, 4, sweeps=50)
    candidates = [
        np.where(np.arange(12) == token, target, assignment)
        for token in range(1, 12)
        for target in (1, 2, 3)
    ]
    assert (
        max(log_likelihood(bigrams, candidate) for candidate in candidates)
        <= log_likelihood(bigrams, assignment) + 1e-6
    )


def test_smoothed_transitions_are_distributions():
    for counts in (
        np.zeros((3, 3, 3)),
        np.random.default_rng(0).poisson(0.3, (5, 5, 5)),
    ):
        probabilities = witten_bell(counts)
        assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=-1), 1)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_counts_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*reference_tokenize(text), None],
        )
        for doc_id, text in read_rows(data_dir, "doc_id", "text")
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    scores = class_model_scores(spark, data_dir).collect()
    scores_by_id = {row.doc_id: row for row in scores}
    assert len(scores) == len(docs) and all(-np.inf < row.score < 0 for row in scores)
    for doc_id, held_out, tokens in docs:
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        assert scores_by_id[doc_id][1:6] == (
            held_out,
            len(tokens),
            in_vocab_count,
            total,
            pytest.approx(base_score, rel=1e-9),
        )
    if data == "sample_dir":
        assert (
            np.mean([row.score > row.base_score for row in scores if row.held_out])
            > 0.9
        )


def test_learns_word_classes_from_synthetic_grammar(spark):
    rng = random.Random(0)
    # Each grammatical role has three frequent words, plus rare words whose suffixes do not indicate the role.
    roles = [
        [f"{role}{n}" for n in range(3)] * 30 + [f"{role}-{n:03d}" for n in range(12)]
        for role in "svo"
    ]
    texts = [
        " ".join(rng.choice(role) for _ in range(8) for role in roles)
        for _ in range(150)
    ]
    model = fit_class_model(
        create_texts_df(spark, list(enumerate(texts))),
        classes=4,
        frequent_words=9,
        pools=4,
    )
    vocabulary = {
        word.decode(): (count, word_class)
        for word, count, word_class in model.vocabulary.collect()
    }
    assert (
        len({(word[:1], word_class) for word, (_, word_class) in vocabulary.items()})
        == 4
    )

    eval_docs = create_texts_df(
        spark,
        [
            (0, "s0 v-001 o2"),
            (1, "o2 v-001 s0"),
            (2, "s0 v-001 o2"),
            (3, "s0 unheard o2"),
        ],
    )
    scores = dict(
        score_texts(eval_docs.coalesce(1), model).select("doc_id", "score").collect()
    )
    expected, history = 0.0, (0, 0)
    for count, word_class in (vocabulary[word] for word in ("s0", "v-001", "o2", "")):
        smoothed_counts = [
            other_count + 0.5
            for other_count, other_class in vocabulary.values()
            if other_class == word_class
        ]
        expected += log10(
            model.transitions[*history, word_class]
            * (count + 0.5)
            / (sum(smoothed_counts) + 0.5)
        )
        history = history[1], word_class
    assert (
        scores[0] == scores[2] == pytest.approx(expected)
        and max(scores[1], scores[3]) < scores[0]
    )
