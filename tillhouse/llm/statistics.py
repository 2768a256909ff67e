"""Corpus-wide event counts in a fixed-size array, independent of the corpus size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import sanitize_text
from tillhouse.llm.kernels.batches import rebatch_by_bytes

_NUM_SLICES = 1024


def count_text_events(
    docs: DataFrame,
    extract_events: Callable[[pa.Array], np.ndarray],
    size: int,
    block_bytes: int,
) -> np.ndarray:
    """Count the occurrences of each event ID below ``size`` that ``extract_events`` finds in the texts.

    Each task accumulates counts in a local array. The arrays are split into slices that are summed in
    parallel, so no single task receives all of them and only the totals are collected to the driver.
    """
    slice_width = -(-size // _NUM_SLICES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SLICES * slice_width, np.int64)
        for batch in rebatch_by_bytes(batches, "text", block_bytes):
            np.add.at(counts, extract_events(batch["text"]), 1)
        yield _compress_counts(
            {
                slice_id: part
                for slice_id, part in enumerate(
                    counts.reshape(_NUM_SLICES, slice_width)
                )
                if part.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["strip"]] = totals.get(row["strip"], 0) + _decompress_counts(
                row["counts"]
            )
        yield _compress_counts(totals)

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "strip int, counts binary"
    )
    total_counts = np.zeros((_NUM_SLICES, slice_width), np.int64)
    for slice_id, counts in (
        partial_counts.repartition("strip")
        .mapInArrow(merge_counts, partial_counts.schema)
        .collect()
    ):
        total_counts[slice_id] = _decompress_counts(counts)
    return total_counts.ravel()[:size]


def _compress_counts(counts_by_slice: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=1)
    counts = pa.array(
        [compressor.compress(part.tobytes()) for part in counts_by_slice.values()],
        pa.binary(),
    )
    return pa.record_batch(
        {"strip": pa.array(list(counts_by_slice), pa.int32()), "counts": counts}
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)
