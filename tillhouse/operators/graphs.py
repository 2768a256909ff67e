"""Graph traversal to arbitrary depth in a logarithmic number of iterations."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, xxhash64

from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.session import materialize, store

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    In each iteration, every task contracts its partition of the edges to stars. Nodes that appear in
    several partitions connect their stars, and only those connecting edges go into the next iteration.
    Edges are range-partitioned by a hash that is reseeded each iteration, so a high-degree node is
    spread over as many tasks as it needs, and even a long chain shrinks by a constant factor.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    edges = store(edges.select("a", "b").dropna())
    leader_mappings = []
    while (num_partitions := ceil(edges.count() / edges_per_task)) > 1:
        endpoint_hashes = xxhash64(lit(len(leader_mappings)), "a"), xxhash64(
            lit(len(leader_mappings)), "b"
        )
        stars = edges.repartitionByRange(
            num_partitions, least(*endpoint_hashes), greatest(*endpoint_hashes)
        ).mapInArrow(_contract_to_stars, schema)
        centres = store(
            aggregate_by_key(
                stars,
                ["node"],
                "min(component) AS leader",
                "collect_set(component) AS centres",
            )
        )
        leader_mappings.append(centres.select("node", "leader"))
        edges = store(
            centres.selectExpr("leader AS a", "explode(centres) AS b")
            .filter("a <> b")
            .distinct()
        )
    labels = store(edges.coalesce(1).mapInArrow(_contract_to_stars, schema))
    for leaders in reversed(leader_mappings):
        labelled = salted_join(
            leaders,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "node",
            "left",
        )
        labels = store(
            labelled.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    deduplicated = [
        pa.table(batch).group_by(["a", "b"], use_threads=False).aggregate([])
        for batch in batches
    ]
    if deduplicated:
        edges = pa.concat_tables(deduplicated)
        nodes = pc.unique(
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        ).sort()
        a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab")
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(local_connected_components(len(nodes), a, b)),
            }
        )


def local_connected_components(
    node_count: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node 0, 1, ... of an in-memory graph."""
    roots = np.arange(node_count)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` as rows of ``node``, ``ancestor`` and ``depth`` in hops.

    A node is its own ancestor at depth 0. A path stops before an unknown parent or an already visited
    node. Each iteration doubles the depth by extending a path with the paths from its endpoint.
    """
    edges = nodes.selectExpr("node", "parent AS ancestor", "1 AS depth").filter(
        "node <> ancestor"
    )
    valid_edges = edges.join(
        nodes.selectExpr("node AS ancestor"), "ancestor", "left_semi"
    )
    paths = materialize(
        union_by_name(
            nodes.selectExpr("node", "node AS ancestor", "0 AS depth"), valid_edges
        )
    )
    current_depth = 1
    while not (frontier := paths.filter(f"depth = {current_depth}")).isEmpty():
        extensions = paths.selectExpr(
            "node AS far_end", "ancestor", f"depth + {current_depth} AS depth"
        )
        extended_paths = (
            frontier.selectExpr("node", "ancestor AS far_end")
            .join(extensions, "far_end")
            .drop("far_end")
        )
        paths = materialize(
            aggregate_by_key(
                union_by_name(paths, extended_paths),
                ["node", "ancestor"],
                "min(depth) AS depth",
            )
        )
        current_depth *= 2
    return paths
