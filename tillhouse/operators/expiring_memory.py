"""Per-key state that is set by one row and expires after a fixed time to live (TTL).

Each state update depends on the previous one, so a window function cannot express this. Tasks scan
their sorted rows instead. Hot keys are split into slices (range buckets) that are scanned in
parallel, after a short preliminary pass computes the initial state of each slice.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillhouse.operators.hot_keys import (
    find_hot_keys,
    split_hot_keys,
    repartition_by_range_bucket,
)
from tillhouse.operators.timeline import join_range_bucket_summary

_MIN_TIMESTAMP_MS = -(1 << 62)


def with_ttl_state(df: DataFrame, key: str, ttl_ms: int) -> DataFrame:
    """Add ``held_ms`` and ``held``: the ``ts_ms`` and ``offer`` of the row that set the key's current state.

    A row more than ``ttl_ms`` after the last update replaces the expired state with its own ``offer``, a
    non-null integer. Rows are ordered by ``ts_ms``, then ``msg_id``; reads do not refresh the TTL.
    """
    order = ["ts_ms", "msg_id"]
    empty_state_exprs = [
        "*",
        "0 AS slice_no",
        f"{_MIN_TIMESTAMP_MS}L AS held_ms",
        "0L AS held",
    ]
    hot_key_hashes = find_hot_keys(df, [key])
    if hot_key_hashes:
        regular_df, bucketed_df = split_hot_keys(df, [key], order, hot_key_hashes)
        initialized_df = join_range_bucket_summary(
            bucketed_df, _compute_initial_states(bucketed_df, key, ttl_ms), [key]
        )
        df = regular_df.selectExpr(*empty_state_exprs).unionByName(initialized_df)
    else:
        df = df.selectExpr(*empty_state_exprs)
    sorted_df = df.repartition(key, "slice_no").sortWithinPartitions(
        key, "slice_no", *order
    )
    return sorted_df.mapInPandas(
        partial(_apply_ttl_to_rows, key=key, ttl_ms=ttl_ms), df.schema
    ).drop("slice_no")


def _apply_ttl_to_rows(
    batches: Iterator[pd.DataFrame], key: str, ttl_ms: int
) -> Iterator[pd.DataFrame]:
    """Replace the slice's initial state on each row with the state in effect at that row."""
    carryover = None
    for batch in filter(len, batches):
        keys, slice_ids, times, values = (
            batch[name].to_numpy() for name in (key, "slice_no", "ts_ms", "offer")
        )
        state = batch[["held_ms", "held"]].to_numpy(np.int64, copy=True)
        group_ids = np.cumsum(
            np.r_[False, (keys[1:] != keys[:-1]) | (slice_ids[1:] != slice_ids[:-1])]
        )
        if carryover is not None and (keys[0], slice_ids[0]) == carryover[:2]:
            state[group_ids == 0] = carryover[2]
        expired = np.flatnonzero(times > state[:, 0] + ttl_ms)
        setter_indices = expired[
            _find_state_setters(group_ids[expired], times[expired], ttl_ms)
        ]
        state[expired] = np.c_[times[setter_indices], values[setter_indices]]
        carryover = (keys[-1], slice_ids[-1], state[-1])
        yield batch.assign(held_ms=state[:, 0], held=state[:, 1])


def _find_state_setters(
    group_ids: np.ndarray, times: np.ndarray, ttl_ms: int
) -> np.ndarray:
    """Return, for each sorted row, the index of the row that set its state."""
    setter_indices = []
    current_group = setter_index = expiry_ms = None
    for index, (group_id, ts_ms) in enumerate(zip(group_ids.tolist(), times.tolist())):
        if group_id != current_group or ts_ms > expiry_ms:
            current_group = group_id
            setter_index = index
            expiry_ms = ts_ms + ttl_ms
        setter_indices.append(setter_index)
    return np.array(setter_indices, dtype=np.intp)


def _compute_initial_states(bucketed_df: DataFrame, key: str, ttl_ms: int) -> DataFrame:
    """Compute the initial state of each slice of a hot key."""

    def compute_transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        """Map each timestamp that could be the slice's first state update to the resulting final state.

        Only timestamps in the first ``ttl_ms`` and the next one after them qualify, which bounds the array sizes.
        """
        deduplicated = pdf.sort_values(["ts_ms", "msg_id"]).drop_duplicates("ts_ms")
        times = deduplicated["ts_ms"].to_numpy()
        values = deduplicated["offer"].to_numpy(np.int64)
        next_setter = np.searchsorted(times, times + ttl_ms, side="right")
        last_setter = np.where(
            next_setter < len(times), next_setter, np.arange(len(times))
        )
        for _ in range(len(times).bit_length()):
            last_setter = last_setter[last_setter]
        final_setters = last_setter[: next_setter[0] + 1]
        group_key = pdf[[key, "slice_no"]].head(1)
        return group_key.assign(
            first_ms=[times[: len(final_setters)]],
            last_ms=[times[final_setters]],
            last_offer=[values[final_setters]],
        )

    key_ddl = bucketed_df.select(key, "slice_no").schema.toDDL()
    slices = (
        repartition_by_range_bucket(bucketed_df)
        .select(key, "slice_no", "ts_ms", "msg_id", "offer")
        .groupBy(key, "slice_no")
    )
    transitions = slices.applyInPandas(
        compute_transitions,
        f"{key_ddl}, first_ms array<bigint>, last_ms array<bigint>, last_offer array<bigint>",
    )
    sorted_df = transitions.repartition(key).sortWithinPartitions(key, "slice_no")
    propagate_states = partial(_propagate_slice_states, key=key, ttl_ms=ttl_ms)
    return sorted_df.mapInPandas(
        propagate_states, f"{key_ddl}, held_ms bigint, held bigint"
    )


def _propagate_slice_states(
    batches: Iterator[pd.DataFrame], key: str, ttl_ms: int
) -> Iterator[pd.DataFrame]:
    current_key = state = None
    for batch in batches:
        initial_states = []
        for row_key, slice_no, first_ms, last_ms, last_offer in batch.itertuples(
            index=False
        ):
            if state is None or row_key != current_key:
                current_key = row_key
                state = (_MIN_TIMESTAMP_MS, 0)
            initial_states.append((row_key, slice_no, *state))
            first_setter = np.searchsorted(first_ms, state[0] + ttl_ms, side="right")
            if first_setter < len(first_ms):
                state = (last_ms[first_setter], last_offer[first_setter])
        yield pd.DataFrame(initial_states, columns=[key, "slice_no", "held_ms", "held"])
