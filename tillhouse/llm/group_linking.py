"""Find connected components of similar group members without materializing all pairs in any group."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from tillhouse.llm.kernels.batches import rebatch_by_bytes
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.session import get_shuffle_partitions, store

# Takes payloads and returns a function that reports which candidate indices are similar to a query index.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Takes the members of groups with many outliers, each with a node from its group's ``largest`` component,
# and returns the node pairs to link.
LargeGroupLinker = Callable[[DataFrame], DataFrame]

MAX_BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 48 << 10
_BATCH_BYTES = 1 << 20
# Target minimum members per block, regardless of payload size; more blocks would only replicate the payloads.
_MIN_BLOCK_MEMBERS = 8
# Target maximum members per block, and the outlier count above which a group goes to the LargeGroupLinker.
# Both uses bound the number of comparisons per member.
_MAX_BLOCK_MEMBERS = 256
# One in this many members is replicated to a second block, which connects the blocks of a group of duplicates.
_REPRESENTATIVE_SHARE = 6


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    max_block_bytes: int = MAX_BLOCK_BYTES,
    link_crowds: LargeGroupLinker | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to another member of one of its groups.

    ``members`` (``group``, ``node``, ``bytes``) and ``payloads`` (``node``, ``payload``) must be materialized. The
    result matches an all-pairs comparison within each group, but pairs already known to be connected are skipped,
    and each task emits only the edges of a spanning forest.

    A group too large for one task is split into overlapping blocks, which connects a group of duplicates at linear
    cost. Outliers (``strays``), the members left outside the group's largest component, are then compared with the
    whole group in tiles. This is quadratic for groups with many outliers, so those are delegated to
    ``link_crowds`` if provided.
    """
    total_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    block_bytes = min(
        max(
            total_bytes // (4 * get_shuffle_partitions(members.sparkSession)),
            _MIN_BLOCK_BYTES,
        ),
        max_block_bytes,
    )
    blocks_expr = f"greatest({_num_blocks_expr('count(*)', 'sum(bytes)', block_bytes)}, ceil(count(*) / {_MAX_BLOCK_MEMBERS}))"
    group_sizes = aggregate_by_key(
        members, ["group"], "count(*) AS members", f"{blocks_expr} AS blocks"
    )
    large_groups = store(group_sizes.filter("blocks > 1"))
    with_sizes = salted_join(
        members, large_groups, ["group"], "node", "left", counted_in="members"
    ).fillna(1, "blocks")

    def build_spanning_forest(assignments: DataFrame) -> DataFrame:
        rows = assignments.join(payloads, "node").select(
            "node", "component", "payload", inline("places")
        )
        tiles = rows.repartition("tile").sortWithinPartitions("tile", "node")
        return tiles.mapInArrow(
            lambda batches: _find_spanning_edges(batches, comparer), "a long, b long"
        )

    components = connected_components(build_spanning_forest(_assign_blocks(with_sizes)))
    if large_groups.isEmpty():
        return components
    labelled = with_sizes.filter("blocks > 1").join(components, "node", "left")
    labelled = store(
        labelled.selectExpr(
            "group", "node", "bytes", "coalesce(component, node) AS component"
        )
    )
    unresolved_groups = store(_find_unresolved_groups(labelled))
    if unresolved_groups.isEmpty():
        return components
    pending = salted_join(
        labelled, unresolved_groups, ["group"], "node", counted_in="members"
    )
    has_many_outliers = col("strays") > _MAX_BLOCK_MEMBERS
    if link_crowds and not unresolved_groups.filter(has_many_outliers).isEmpty():
        components = components.union(link_crowds(pending.filter(has_many_outliers)))
        pending = pending.filter(~has_many_outliers)
    return connected_components(
        build_spanning_forest(
            _assign_tiles(pending, block_bytes, max_block_bytes)
        ).union(components)
    )


def _num_blocks_expr(count_expr: str, bytes_expr: str, block_bytes: int | str) -> str:
    return f"least(ceil({bytes_expr} / {block_bytes}), ceil({count_expr} / {_MIN_BLOCK_MEMBERS}))"


def _assign_blocks(members: DataFrame) -> DataFrame:
    primary_block = "pmod(xxhash64(node, group), blocks)"
    secondary_block = f"if(pmod(hash(node, group), {_REPRESENTATIVE_SHARE}) = 0, pmod(xxhash64(group, node), blocks), {primary_block})"
    tile_struct = (
        "struct(xxhash64(group, block) AS tile, true AS asks, true AS answers)"
    )
    tiles_expr = f"transform(array_distinct(array({primary_block}, {secondary_block})), block -> {tile_struct})"
    return members.selectExpr("node", "node AS component", f"{tiles_expr} AS places")


def _find_unresolved_groups(labelled: DataFrame) -> DataFrame:
    component_sizes = aggregate_by_key(
        labelled, ["group", "component"], "sum(bytes) AS bytes", "count(*) AS members"
    )
    return aggregate_by_key(
        component_sizes,
        ["group"],
        "max_by(component, struct(bytes, component)) AS largest",
        "sum(members) AS members",
        "sum(members) - max_by(members, struct(bytes, component)) AS strays",
        "sum(bytes) AS group_bytes",
        "sum(bytes) - max(bytes) AS stray_bytes",
    ).filter("stray_bytes > 0")


def _assign_tiles(members: DataFrame, min_bytes: int, max_bytes: int) -> DataFrame:
    """Tile each group as a grid: each outlier is a query across one row, each member a candidate down one column."""
    side_bytes = f"least(greatest(stray_bytes, {min_bytes}), {max_bytes})"
    height = _num_blocks_expr("strays", "stray_bytes", side_bytes)
    width = _num_blocks_expr("members", "group_bytes", side_bytes)
    grid = members.selectExpr("*", f"{height} AS height", f"{width} AS width")
    query_tiles = """transform(sequence(0L, width - 1), x ->
        struct(xxhash64(group, pmod(xxhash64(node), height), x) AS tile, true AS asks, false AS answers))"""
    candidate_tiles = """transform(sequence(0L, height - 1), y ->
        struct(xxhash64(group, y, pmod(xxhash64(node), width)) AS tile, false AS asks, true AS answers))"""
    return grid.selectExpr(
        "node",
        "component",
        f"if(component = largest, array(), {query_tiles}) || {candidate_tiles} AS places",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that every batch ends on a tile boundary."""
    pending = []
    for batch in rebatch_by_bytes(batches, "payload", _BATCH_BYTES):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        if split_idx := np.searchsorted(tiles, tiles[-1]):
            yield rows[:split_idx]
        pending = [rows[split_idx:]]
    yield from pending


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], comparer: Comparer
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        is_similar = comparer(batch["payload"])
        tiles, nodes, labels, is_query, is_candidate = (
            np.array(batch[name])
            for name in ("tile", "node", "component", "asks", "answers")
        )
        sources, targets = [], []
        for start, end in pairwise(
            [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(batch)]
        ):
            tile_labels = labels[start:end]
            tile_is_candidate = is_candidate[start:end]
            for query_idx in start + np.flatnonzero(is_query[start:end]):
                is_candidate[query_idx] = False
                candidates = start + np.flatnonzero(
                    tile_is_candidate & (tile_labels != labels[query_idx])
                )
                if len(candidates) and len(
                    matches := candidates[is_similar(query_idx, candidates)]
                ):
                    match_by_label = dict(
                        zip(labels[matches].tolist(), matches.tolist())
                    )
                    tile_labels[
                        np.isin(tile_labels, list(match_by_label), kind="sort")
                    ] = labels[query_idx]
                    sources += [query_idx] * len(match_by_label)
                    targets += match_by_label.values()
        yield pa.record_batch({"a": nodes[sources], "b": nodes[targets]})
