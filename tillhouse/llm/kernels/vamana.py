"""A flat proximity graph with robust pruning, based on Subramanya et al., "DiskANN" (2019).

Points are unit vectors. A graph is a matrix with one adjacency list per row, padded with `NO_NODE`.
Insertions and searches are batched, as in Manohar et al., "ParlayANN" (2024).
"""

import numpy as np

from tillhouse.llm.kernels.batches import concat_ranges
from tillhouse.llm.kernels.clusters import k_means

NO_NODE = -1

_MEDOIDS = 8
_BATCH_SIZE = 256
_PAIRS_PER_STEP = 1 << 13


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the points nearest a few centroids. Searches start from all of them to avoid getting stuck in a cluster."""
    return np.unique(
        (points @ k_means(points, _MEDOIDS, iterations=2).T).argmax(axis=0)
    )


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    medoids: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search from the medoids and return each query's expanded nodes and their cosine similarities."""
    query_vecs = points[queries]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [*medoids, NO_NODE]] = True
    active = np.arange(len(queries))
    nodes = np.tile(medoids, (len(queries), 1))
    sims = query_vecs @ points[medoids].T
    pending = np.ones(nodes.shape, bool)
    visited, visited_sims = [], []
    while len(active):
        rows = np.arange(len(active))
        best_idx = np.where(pending, sims, -np.inf).argmax(axis=1)
        pending[rows, best_idx] = False
        visited.append(np.full(len(queries), NO_NODE))
        visited_sims.append(np.full(len(queries), -np.inf, np.float32))
        visited[-1][active], visited_sims[-1][active] = (
            nodes[rows, best_idx],
            sims[rows, best_idx],
        )

        neighbours = graph[nodes[rows, best_idx]]
        unseen = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        new_sims = np.where(
            unseen,
            (points.take(neighbours, axis=0) @ query_vecs[active, :, None])[..., 0],
            -np.inf,
        )
        sims = np.hstack([sims, new_sims])
        top_k = rows[:, None], np.argsort(-sims, axis=1)[:, :beam]
        nodes = np.hstack([nodes, neighbours])[top_k]
        sims = sims[top_k]
        pending = np.hstack([pending, unseen])[top_k]
        has_pending = pending.any(axis=1)
        active = active[has_pending]
        nodes = nodes[has_pending]
        sims = sims[has_pending]
        pending = pending[has_pending]
    return np.column_stack(visited), np.column_stack(visited_sims)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's nearest candidates, pruning any that are ``alpha`` times closer to a selected neighbour."""
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0)
    distances = 1 - (vectors @ points[nodes, :, None])[..., 0]
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
    occludes = alpha**2 * (1 - vectors @ vectors.mT) <= distances[:, None, :]
    selected = np.full((len(nodes), degree), NO_NODE)
    for i in range(degree):
        closest = distances.argmin(axis=1)
        selected[:, i] = np.where(
            np.isfinite(distances[rows, closest]), candidates[rows, closest], NO_NODE
        )
        distances[occludes[rows, closest] | (candidates == selected[:, i, None])] = (
            np.inf
        )
    return selected


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Insert points in batches of increasing size: search, prune the visited nodes, and add reverse edges."""
    medoids = find_medoids(points)
    graph = np.full((len(points), degree), NO_NODE)
    order = np.random.default_rng(0).permutation(len(points))
    num_inserted = 0
    while num_inserted < len(points):
        batch = order[
            num_inserted : num_inserted
            + min(max(num_inserted // 3, _MEDOIDS), _BATCH_SIZE)
        ]
        visited, _ = greedy_search(points, graph, medoids, batch, beam)
        # Limit new nodes to half the maximum degree to leave room for reverse edges.
        selected = robust_prune(points, batch, visited, degree // 2, alpha)
        sources = batch.repeat(degree // 2)[selected.ravel() != NO_NODE]
        targets = selected[selected != NO_NODE]
        _add_edges(
            points,
            graph,
            np.append(sources, targets),
            np.append(targets, sources),
            alpha,
        )
        num_inserted += len(batch)
    return graph


def _add_edges(
    points: np.ndarray,
    graph: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    alpha: float,
) -> None:
    nodes, rows = np.unique(sources, return_inverse=True)
    degree = graph.shape[1]
    is_edge = graph[nodes] != NO_NODE
    adj = build_adjacency(
        len(nodes),
        np.append(rows, is_edge.nonzero()[0]),
        np.append(targets, graph[nodes][is_edge]),
    )
    graph[nodes, : adj.shape[1]] = adj[:, :degree]
    out_degrees = (adj != NO_NODE).sum(axis=1)
    # Prune adjacency lists of similar length together, so one high-degree node does not inflate padding for the rest.
    widths = np.where(out_degrees > degree, -(-out_degrees // 8) * 8, 0)
    for width in np.unique(widths[widths > 0]):
        to_prune = widths == width
        graph[nodes[to_prune]] = robust_prune(
            points, nodes[to_prune], adj[to_prune, :width], degree, alpha
        )


def build_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build padded adjacency lists from an edge list, dropping duplicate edges."""
    sources, targets = np.divmod(
        np.unique(sources.astype(np.int64) << 32 | targets, return_counts=True)[0],
        1 << 32,
    )
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), NO_NODE)
    graph[sources, concat_ranges(np.zeros_like(degrees), degrees)] = targets
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    medoids: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean matrix of the matches found for each point with cosine similarity of at least ``threshold``.

    A greedy search from the medoids finds the initial matches. The query point and every match are then expanded
    breadth-first, with no beam limit, until no unseen neighbour is in range. Edges are treated as undirected,
    because pruning leaves points on the boundary of a dense cluster without incoming edges.
    """
    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[(graph != NO_NODE).nonzero()[0], graph[graph != NO_NODE]] = True
    adjacency |= adjacency.T
    matches = np.eye(len(points), dtype=bool)
    for start in range(0, len(points), _BATCH_SIZE):
        in_range = matches[start : start + _BATCH_SIZE]
        queries = start + np.arange(len(in_range))
        visited, sims = greedy_search(points, graph, medoids, queries, beam)
        in_range[(sims >= threshold).nonzero()[0], visited[sims >= threshold]] = True
        seen, frontier = in_range.copy(), in_range.copy()
        while (expanded := frontier.any(axis=0)).any():
            reached = (
                frontier[:, expanded].astype(np.float32)
                @ adjacency[expanded].astype(np.float32)
                > 0
            )
            query_rows, neighbours = (reached & ~seen).nonzero()
            frontier[:] = False
            frontier[query_rows, neighbours] = (
                paired_dot_products(points, queries[query_rows], neighbours)
                >= threshold
            )
            seen |= reached
            in_range |= frontier
    return matches


def paired_dot_products(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of points, using the dtype of ``points``."""
    products = np.empty(len(left), points.dtype)
    for start in range(0, len(left), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        products[chunk] = np.vecdot(
            points.take(left[chunk], axis=0), points.take(right[chunk], axis=0)
        )
    return products
