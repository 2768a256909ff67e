import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.rows import EDGE_CASE_TEXTS
from tillhouse.llm.kernels.hypergeometric import (
    sample_multivariate_hypergeometric,
    sample_allocation_row,
)
from tillhouse.llm.sharding import shuffle_into_shards, shuffled_shards


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_allocation_rows_have_exact_marginals(scale):
    sources = np.array([5, 0, 17, 1, 9]) * scale
    targets = np.array([8, 8, 0, 16]) * scale
    matrix = np.array(
        [
            sample_allocation_row(sources, targets, source, seed=3)
            for source in range(len(sources))
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == sources).all()
        and (matrix.sum(axis=0) == targets).all()
    )


def test_samples_follow_hypergeometric_distribution():
    rng, trials = np.random.default_rng(0), 6_000
    counts = Counter(
        sample_multivariate_hypergeometric(rng, np.array([4, 6]), 5)[0]
        for _ in range(trials)
    )
    for k in range(5):
        assert counts[k] / trials == pytest.approx(
            comb(4, k) * comb(6, 5 - k) / comb(10, 5), abs=0.02
        )


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    input_df = spark.range(0, 10_003, 1, 5).selectExpr(
        "id", "'old' AS shard", "map(1, 2) AS `odd.name`"
    )
    sharded_df = shuffle_into_shards(input_df, 7)
    assignments = sharded_df.select("id", "shard", "slot").toPandas()
    assert sharded_df.columns == ["id", "odd.name", "shard", "slot"] and sorted(
        assignments.id
    ) == list(range(10_003))
    for _, shard in assignments.groupby("shard"):
        assert list(shard.slot) == list(range(1_429))
        assert (
            abs(shard.id.corr(shard.slot)) < 0.1 and abs(shard.id.mean() - 5_001) < 300
        )
    assert_rows(
        sharded_df.select("id", "shard", "slot"), assignments.itertuples(index=False)
    )
    assert list(
        shuffle_into_shards(input_df, 7, seed=1).select("id").toPandas().id
    ) != list(assignments.id)


def test_sharding_preserves_edge_case_rows(spark, odd_dir):
    sharded_df = shuffled_shards(spark, odd_dir)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert_rows(
        sharded_df.select("shard", "slot"),
        [(i % 8, i // 8) for i in range(len(EDGE_CASE_TEXTS))],
    )


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert shuffled_shards(spark, empty_dir).collect() == []
