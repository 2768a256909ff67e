"""Streaming deduplication with Bloom filters. State is a few bytes per key, but false positives drop some keys."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_HASH_COLUMNS = ["base", "stride"]
_MIN_LAYER_KEYS = 1_024


class ScalableBloomFilter:
    """A Bloom filter whose false positive rate stays bounded for any number of keys.

    When a layer fills up, a new one is added with twice the capacity and half the error rate (Almeida et al.,
    "Scalable Bloom Filters"). The rates sum to half of ``loss_rate``, leaving a margin for random variation.
    """

    STATE_SCHEMA = "layers array<binary>, probes array<int>, room bigint"

    def __init__(
        self, capacity: int, loss_rate: float, state: tuple = ((), (), 0)
    ) -> None:
        self._capacity = max(capacity, _MIN_LAYER_KEYS)
        self._loss_rate = loss_rate
        layers, hash_counts, self._room = state
        self._layers = [np.frombuffer(layer, np.uint8).copy() for layer in layers]
        self._probes = list(hash_counts)

    @property
    def state(self) -> tuple:
        return [layer.tobytes() for layer in self._layers], self._probes, self._room

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may have been added. Each key is a pair of 64-bit hashes."""
        seen = np.zeros(len(hashes), bool)
        for layer, num_hashes in zip(self._layers, self._probes):
            byte_indices, bit_masks = self._bits(hashes, layer, num_hashes)
            seen |= (layer[byte_indices] & bit_masks).all(axis=1)
        return seen

    def add(self, hashes: np.ndarray) -> None:
        while len(hashes):
            if not self._room:
                self._grow()
            chunk = hashes[: self._room]
            hashes = hashes[self._room :]
            np.bitwise_or.at(
                self._layers[-1], *self._bits(chunk, self._layers[-1], self._probes[-1])
            )
            self._room -= len(chunk)

    def _grow(self) -> None:
        layer_index = len(self._layers)
        num_hashes = math.ceil(-math.log2(self._loss_rate)) + layer_index + 2
        self._room = self._capacity << layer_index
        self._layers.append(
            np.zeros(math.ceil(self._room * num_hashes / math.log(2) / 8), np.uint8)
        )
        self._probes.append(num_hashes)

    @staticmethod
    def _bits(
        hashes: np.ndarray, layer: np.ndarray, num_hashes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hash_indices = np.arange(num_hashes, dtype=np.uint64)
        bit_indices = ((hashes[:, :1] + hash_indices * hashes[:, 1:]) >> 8) % (
            8 * len(layer)
        )
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


def deduplicate_with_bloom_filter(
    stream_df: DataFrame,
    key: Sequence[str],
    period: str,
    expected_keys: int,
    loss_rate: float,
    shards: int,
) -> DataFrame:
    """Emit at most one row per ``key``. False positives drop at most a ``loss_rate`` fraction of the keys.

    ``period`` is a SQL expression determined by the key, such as its day. Each period has ``shards``
    filters with a combined capacity of ``expected_keys``, so a batch loads state only for its own periods.
    ``shards`` and ``period`` must stay the same across restarts.
    """
    if not 0 < loss_rate < 1 or expected_keys < 1:
        raise ValueError(
            "loss_rate must lie between 0 and 1, and expected_keys must be positive"
        )

    def deduplicate_shard(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_args = [state.get] if state.exists else []
        bloom_filter = ScalableBloomFilter(
            expected_keys // shards, loss_rate, *state_args
        )
        for batch in _deduplicate_within_batches(batches):
            hashes = batch[_HASH_COLUMNS].to_numpy().astype(np.uint64)
            is_new = ~bloom_filter.contains(hashes)
            bloom_filter.add(hashes[is_new])
            yield batch.loc[is_new, ["message"]]
        state.update(bloom_filter.state)

    # Serialize rows as JSON because pandas would convert integer columns with nulls to floats.
    key_json = f"to_json(struct({', '.join(key)}))"
    hashed_df = stream_df.selectExpr(
        f"{period} AS period",
        f"pmod(xxhash64(0, {key_json}), {shards}) AS shard",
        f"xxhash64(1, {key_json}) AS base",
        f"xxhash64(2, {key_json}) AS stride",
        "to_json(struct(*)) AS message",
    )
    # Deduplicate before the shuffle so that a hot key does not skew its shard.
    shard_groups = hashed_df.mapInPandas(
        _deduplicate_within_batches, hashed_df.schema
    ).groupBy("period", "shard")
    deduplicated_df = shard_groups.applyInPandasWithState(
        deduplicate_shard,
        "message string",
        ScalableBloomFilter.STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(
        from_json("message", stream_df.schema).alias("row")
    ).select("row.*")


def _deduplicate_within_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop_duplicates(_HASH_COLUMNS)
