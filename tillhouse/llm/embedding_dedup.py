"""Find near-duplicate vectors by range search on Vamana (robust-pruned) graphs over overlapping cluster shards."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, expr, size

from tillhouse.llm.corpus import read_table
from tillhouse.llm.kernels.clusters import Clusters
from tillhouse.llm.kernels.vamana import (
    NO_NODE,
    build_adjacency,
    build_graph,
    find_medoids,
    paired_dot_products,
    range_search,
)
from tillhouse.operators.graphs import connected_components, local_connected_components
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.session import store

log = logging.getLogger(__name__)

_VALID_VECTOR_PREDICATE = """exists(vector, x -> x <> 0)
    AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""
# Points up to this far below the threshold are still expanded, since they may lead to further matches.
_RANGE_SLACK = 0.03
_MAX_ATTEMPTS = 3
_AUDIT_ROWS_PER_STEP = 1_024


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings. All vectors are indexed; ``sample_rows`` only limits the sample used to fit clusters."""

    shard_size: int = 1_000
    overlap: int = 4
    degree: int = 24
    beam: int = 16
    alpha: float = 1.2
    sample_rows: int = 20_000


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
    audit_queries: int = 2_000,
    target_recall: float = 0.98,
    min_recall: float = 0.9,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id), ``kept`` and the
    run's ``audit_recall``. Identical vectors are deduplicated first. Each vector is assigned to the shards of its
    nearest clusters, a graph is built per shard, and neighbour lists are merged across shards. Each vector is then
    queried against its shards and the candidates are verified. Links are counted locally and never materialized.

    Recall is measured by brute-force search for up to ``audit_queries`` vectors. While it is below
    ``target_recall``, the index is rebuilt, at most twice, with more overlap and a wider beam. The job fails if
    the final recall is below ``min_recall``.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other, and different vectors with the same id
    share their links. A row with a null id links only to identical vectors; if there are none, its ``component_id``
    is null and it is kept. An empty input returns no rows. Other columns are ignored.
    """
    # Keep floats as they are and upcast inside the tasks. This halves every shuffle without affecting similarities.
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS {vector_type}) AS vector"
    ).selectExpr(
        "*",
        f"coalesce({_VALID_VECTOR_PREDICATE}, false) AS usable",
        "unhex(sha2(string(vector), 256)) AS digest",
    )
    valid_rows = rows.filter("usable")
    deduplicated = store(
        aggregate_by_key(
            valid_rows,
            ["digest"],
            "min(vec_id) AS node",
            "count(*) AS copies",
            "min(vector) AS vector",
        )
    )
    points = deduplicated.filter("node IS NOT NULL").drop("digest")
    links, recall = _find_edges_with_recall(
        points, threshold, settings, audit_queries, target_recall
    )
    if recall < min_recall:
        raise RuntimeError(
            f"the index finds only {recall:.3f} of the links at a cosine of {threshold}"
        )

    components = connected_components(
        links.selectExpr("node AS a", "leader AS b").filter("a <> b")
    )
    linked = deduplicated.join(_compute_degrees(links), "node", "left").join(
        components, "node", "left"
    )
    groups = linked.selectExpr(
        "digest",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    results = salted_join(
        valid_rows.drop("vector"),
        store(groups.filter("n_links > 0")),
        ["digest"],
        "vec_id",
        "left",
        counted_in="copies",
    )
    return results.unionByName(
        rows.filter("NOT usable"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id <=> coalesce(component, vec_id) AS kept",
        f"double({recall}) AS audit_recall",
    )


def _find_edges_with_recall(
    points: DataFrame,
    threshold: float,
    settings: GraphSettings,
    audit_queries: int,
    target_recall: float,
) -> tuple[DataFrame, float]:
    num_points = points.count()
    sample_size = max(settings.sample_rows, audit_queries)
    if not num_points:
        return points.selectExpr("node", "copies AS links", "node AS leader"), 1.0
    hash_ranked = points.withColumn(
        "turn", expr(f"(xxhash64(node) / pow(2, 64) + 0.5) * {num_points}")
    )
    sample = (
        hash_ranked.filter(col("turn") < 2 * sample_size + 100)
        .orderBy("turn")
        .limit(sample_size)
        .toArrow()
    )
    for _ in range(_MAX_ATTEMPTS):
        clustered = store(
            _with_clusters(points, sample[: settings.sample_rows], num_points, settings)
        )
        sizes = store(_shard_sizes(clustered, settings.shard_size))
        indexed = clustered.join(
            _build_merged_graph(_assign_shards(clustered, sizes), settings),
            "node",
            "left",
        )
        links = store(
            _search_shards(_assign_shards(indexed, sizes), threshold, settings.beam)
        )
        recall = _recall(points, sample[:audit_queries], links, threshold)
        log.info("recall %.4f with %s", recall, settings)
        if recall >= target_recall:
            break
        settings = replace(
            settings,
            overlap=2 * settings.overlap,
            degree=settings.degree + 8,
            beam=2 * settings.beam,
        )
    return links, recall


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, truncated or padded to ``dim`` and scaled by powers of two so squares cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    max_dim = max(lengths.max(), dim or 0)
    matrix = np.zeros((len(vectors), max_dim))
    matrix[np.arange(max_dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])[
        :, :dim
    ]


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _with_clusters(
    points: DataFrame, sample: pa.Table, num_points: int, settings: GraphSettings
) -> DataFrame:
    """Add each point's dimension (``width``) and nearest ``clusters``."""
    dim = int(np.median(pc.list_value_length(sample["vector"])))
    num_clusters = ceil(num_points * settings.overlap / settings.shard_size)
    clusters = Clusters.fit(
        _l2_normalize(_to_scaled_matrix(sample["vector"], dim)).astype(np.float32),
        num_clusters,
    )

    @arrow_udf("array<long>")
    def nearest_clusters(vectors: pa.Array) -> pa.Array:
        cluster_ids = clusters.nearest(
            _l2_normalize(_to_scaled_matrix(vectors, dim)), settings.overlap
        )
        return pa.ListArray.from_arrays(
            np.arange(0, cluster_ids.size + 1, cluster_ids.shape[1], np.int32),
            cluster_ids.ravel(),
        )

    return points.withColumns(
        {"width": size("vector"), "clusters": nearest_clusters("vector")}
    )


def _shard_sizes(clustered: DataFrame, shard_size: int) -> DataFrame:
    """Count the ``members`` of each shard. Shards larger than twice ``shard_size`` are split into ``parts``."""
    members = clustered.selectExpr("width", "explode(clusters) AS cluster")
    parts_expr = f"ceil(count(*) / {2 * shard_size}) AS parts"
    return aggregate_by_key(
        members, ["cluster", "width"], "count(*) AS members", parts_expr
    )


def _assign_shards(clustered: DataFrame, sizes: DataFrame) -> DataFrame:
    """Explode each point to one row per cluster and assign it to a ``part`` of that shard."""
    members = clustered.withColumn("cluster", explode("clusters"))
    with_sizes = salted_join(
        members, sizes, ["cluster", "width"], "node", counted_in="members"
    )
    return with_sizes.withColumn("part", expr("pmod(xxhash64(node, cluster), parts)"))


def _build_merged_graph(shards: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return each ``node`` with its ``neighbours`` merged across shards, at most ``overlap * degree`` per node."""

    def build_edges(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        nodes = part["node"].to_numpy()
        unit_vectors = _l2_normalize(_to_scaled_matrix(part["vector"])).astype(
            np.float32
        )
        graph = build_graph(
            unit_vectors, settings.degree, settings.beam, settings.alpha
        )
        return pa.table(
            {
                "node": nodes[(graph != NO_NODE).nonzero()[0]],
                "neighbour": nodes[graph[graph != NO_NODE]],
            }
        )

    parts = shards.select("cluster", "width", "part", "node", "vector").groupBy(
        "cluster", "width", "part"
    )
    edges = parts.applyInArrow(build_edges, "node long, neighbour long")
    return aggregate_by_key(edges, ["node"], "collect_set(neighbour) AS neighbours")


def _search_shards(shards: DataFrame, threshold: float, beam_width: int) -> DataFrame:
    """Return each linked ``node`` per tile, with its local degree (``links``) and component root (``leader``).

    A tile covers one part of a shard or a pair of parts, so splitting a shard drops no candidate pairs. Each link
    is counted once: in the lowest-numbered cluster its endpoints share, in the tile for their two parts.
    """

    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cluster, _, low, high = (field.as_py() for field in key)
        tile = tile.sort_by("node")
        nodes, copies, part_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "part")
        )
        vectors = _to_scaled_matrix(tile["vector"])
        unit_vectors = _l2_normalize(vectors).astype(np.float32)
        part_indices = [
            np.flatnonzero(part_ids == part_id) for part_id in np.unique(part_ids)
        ]
        medoids = np.concatenate(
            [indices[find_medoids(unit_vectors[indices])] for indices in part_indices]
        )
        candidates = range_search(
            unit_vectors,
            _build_tile_subgraph(tile),
            medoids,
            threshold - _RANGE_SLACK,
            beam_width,
        )

        a, b = np.triu(
            (candidates | candidates.T)
            & ((part_ids[:, None] != part_ids) | (low == high)),
            1,
        ).nonzero()
        cluster_ids = (
            pc.list_flatten(tile["clusters"]).to_numpy().reshape(len(tile), -1).T
        )
        shares_earlier_cluster = np.zeros(len(a), bool)
        for clusters_a, clusters_b in product(cluster_ids, repeat=2):
            shares_earlier_cluster |= (clusters_a[a] == clusters_b[b]) & (
                clusters_a[a] < cluster
            )
        a = a[~shares_earlier_cluster]
        b = b[~shares_earlier_cluster]
        norms = np.linalg.norm(vectors, axis=1)
        is_match = (
            paired_dot_products(vectors, a, b) / (norms[a] * norms[b]) >= threshold
        )
        a, b = a[is_match], b[is_match]
        degrees = (
            np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        ).astype(np.int64)
        roots = nodes[local_connected_components(len(tile), a, b)]
        return pa.table({"node": nodes, "links": degrees, "leader": roots}).filter(
            degrees > 0
        )

    paired = shards.withColumn("other", expr("explode(sequence(0L, parts - 1))"))
    tiles = paired.selectExpr(
        "*", "least(part, other) AS low", "greatest(part, other) AS high"
    )
    tiles = tiles.drop("members", "parts", "other")
    return tiles.groupBy("cluster", "width", "low", "high").applyInArrow(
        search_tile, "node long, links long, leader long"
    )


def _build_tile_subgraph(tile: pa.Table) -> np.ndarray:
    neighbours = tile["neighbours"].combine_chunks()
    targets = (
        pc.index_in(pc.list_flatten(neighbours), tile["node"])
        .fill_null(NO_NODE)
        .to_numpy()
    )
    sources = np.repeat(
        np.arange(len(tile)), pc.list_value_length(neighbours).fill_null(0).to_numpy()
    )
    return build_adjacency(
        len(tile), sources[targets != NO_NODE], targets[targets != NO_NODE]
    )


def _compute_degrees(links: DataFrame) -> DataFrame:
    return aggregate_by_key(links, ["node"], "sum(links) AS links")


def _recall(
    points: DataFrame, queries: pa.Table, links: DataFrame, threshold: float
) -> float:
    """Return the lower of the queries' micro-averaged (per link) and macro-averaged (per query) recall.

    The macro average prevents one large, easily found group from masking missed pairs.
    """
    nodes = queries["node"].to_numpy()
    dims = pc.list_value_length(queries["vector"]).to_numpy()
    query_vectors = _l2_normalize(_to_scaled_matrix(queries["vector"]))

    def count_true_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(nodes))
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_AUDIT_ROWS_PER_STEP):
                unit_vectors = _l2_normalize(
                    _to_scaled_matrix(chunk["vector"], query_vectors.shape[1])
                )
                query_idx, row_idx = (
                    query_vectors @ unit_vectors.T >= threshold
                ).nonzero()
                same_dim = (
                    dims[query_idx]
                    == pc.list_value_length(chunk["vector"]).to_numpy()[row_idx]
                )
                is_neighbour = same_dim & (
                    nodes[query_idx] != chunk["node"].to_numpy()[row_idx]
                )
                counts += np.bincount(
                    query_idx,
                    chunk["copies"].to_numpy()[row_idx] * is_neighbour,
                    len(nodes),
                )
        yield pa.record_batch({"node": nodes, "due": counts}).filter(counts > 0)

    ground_truth = aggregate_by_key(
        points.mapInArrow(count_true_neighbours, "node long, due double"),
        ["node"],
        "sum(due) AS due",
    )
    compared = ground_truth.join(_compute_degrees(links), "node", "left").selectExpr(
        "due", "least(coalesce(links, 0), due) AS found"
    )
    return compared.selectExpr(
        "coalesce(least(sum(found) / sum(due), avg(found / due)), 1)"
    ).first()[0]


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count and component at a cosine similarity threshold of 0.95."""
    return find_similar_vectors(read_table(spark, sf_dir, "embeddings"))
