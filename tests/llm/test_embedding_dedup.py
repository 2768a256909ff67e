import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.rows import reference_components, with_conflicting_columns
from tillhouse.llm.embedding_dedup import (
    GraphSettings,
    find_similar_vectors,
    similar_vectors,
)
from tillhouse.llm.kernels.vamana import (
    NO_NODE,
    build_graph,
    find_medoids,
    greedy_search,
    range_search,
    robust_prune,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_robust_prune_skips_redundant_neighbours():
    angles = np.array([0, 0.5, 0.55, -0.7])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, NO_NODE]]), degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, NO_NODE]]


def test_greedy_search_finds_target_and_visits_few_nodes():
    points = unit(np.random.default_rng(0).standard_normal((1_000, 12))).astype(
        np.float32
    )
    visited, _ = greedy_search(
        points,
        build_graph(points, 16, 16, 1.2),
        find_medoids(points),
        np.arange(1_000),
        16,
    )
    assert (visited == np.arange(1_000)[:, None]).any(axis=1).mean() > 0.98 and (
        visited != NO_NODE
    ).sum(axis=1).mean() < 30


def test_range_search_expands_beyond_beam_width_in_dense_cluster():
    noise = np.random.default_rng(0).standard_normal((900, 64))
    points = unit(np.vstack([noise[:400], noise[0] + 0.1 * noise[400:]])).astype(
        np.float32
    )
    matches = range_search(
        points, build_graph(points, 16, 16, 1.2), find_medoids(points), 0.92, beam=16
    )
    assert (matches == (points @ points.T >= 0.92)).all()


@pytest.mark.parametrize("overlap", [3, 1])
def test_recall_against_brute_force(spark, overlap):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.standard_normal((1_200, 32)))
    # Add pairs near the similarity threshold, a cluster that exceeds the shard size, and exact duplicates.
    near_duplicates = base_vectors[:400] + 0.055 * rng.standard_normal((400, 32))
    cluster = base_vectors[-1] + 0.035 * rng.standard_normal((700, 32))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, near_duplicates, cluster, np.tile(cluster[0], (150, 1))]
        )
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = find_similar_vectors(
        df, settings=GraphSettings(shard_size=250, overlap=overlap)
    ).toPandas()
    result = result.sort_values("vec_id", ignore_index=True)

    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    expected_links = adjacency.sum(axis=1) - 1
    labels = result.vec_id.map(
        reference_components(range(len(vectors)), zip(*np.triu(adjacency, 1).nonzero()))
    )
    assert (result.n_links <= expected_links).all() and (
        result.n_links[expected_links > 0] / expected_links[expected_links > 0]
    ).mean() > 0.96
    assert (labels[result.component_id].to_numpy() == labels).all() and (
        result.component_id == labels
    ).mean() > 0.99
    assert (
        result.audit_recall[0] >= 0.97
        and (result.kept == (result.vec_id == result.component_id)).all()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, np.inf],
    ]
    similar_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    result = find_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 23, 24, None)
    ]
    assert_rows(
        result.drop("audit_recall"),
        singletons + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows],
    )


def test_float_vectors_are_verified_in_double_precision(spark):
    # The first two vectors have cosine similarity 1 - 5e-11, which rounds to 1 in single precision.
    df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 1e-5]), (3, [2.0, 0.0])], VECTORS_SCHEMA
    )
    result = find_similar_vectors(
        df.withColumn("embedding", df.embedding.cast("array<float>")), 1 - 1e-12
    )
    assert_rows(
        result.drop("audit_recall"),
        [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)],
    )


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert similar_vectors(spark, empty_dir).collect() == []
