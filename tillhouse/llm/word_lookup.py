"""Join each word in a corpus to its lookup values without shuffling one row per occurrence."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tillhouse.llm.corpus import select_id_and_text, ensure_deterministic
from tillhouse.llm.kernels.batches import flatten_bytes, rebatch_by_bytes
from tillhouse.llm.kernels.words import (
    Splitter,
    IndexedWords,
    chunk_by_word_count,
    index_words,
)

BLOCK_BYTES = 32 << 20
# A block ID is the partition ID followed by this many bits of a hash of the block's distinct words.
_NAME_BITS = 40

# Builds output rows from doc IDs, their word indices and offsets, and the lookup values ordered by word index.
Assembler = Callable[[pa.Array, np.ndarray, np.ndarray, pa.RecordBatch], pa.RecordBatch]


def look_up_words(
    docs: DataFrame,
    splitter: Splitter,
    lookup: Callable[[DataFrame], DataFrame],
    assemble: Assembler,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split texts into words, fetch their values with ``lookup``, and map the values back to word positions.

    Each task splits its texts into blocks and dictionary-encodes each block into its distinct words, as rows of
    ``block``, ``slot`` (the word index) and ``word``, and a layout: the word index at each position. Even the most
    frequent word has one row per block, which avoids hot keys. ``lookup`` replaces the ``word`` column with value
    columns. Its rows are then cogrouped with their block's layout, and ``assemble`` builds the output.

    Words and layouts are computed in two passes over the texts, which is cheaper than materializing them. Block
    IDs include a hash of the words, so inconsistent passes fail instead of returning mismatched values.
    """
    texts = ensure_deterministic(select_id_and_text(docs))

    def encode_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array, IndexedWords]]:
        for block_index, batch in enumerate(
            rebatch_by_bytes(batches, "text", block_bytes)
        ):
            words = index_words(batch["text"], splitter)
            block_hash = (
                xxhash.xxh3_64_intdigest(flatten_bytes(words.distinct)[0], block_index)
                >> 64 - _NAME_BITS
            )
            yield TaskContext.get().partitionId() << _NAME_BITS | block_hash, batch[
                "doc_id"
            ], words

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, _, words in encode_blocks(batches):
            word_indices = np.arange(len(words.distinct), dtype=np.int32)
            yield pa.record_batch(
                {
                    "block": np.full(len(word_indices), block_id),
                    "slot": word_indices,
                    "word": words.distinct,
                }
            )

    def build_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, doc_ids, words in encode_blocks(batches):
            doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
            row = {
                "block": [block_id],
                "doc_ids": doc_id_list,
                "offsets": [words.offsets],
                "slots": [_compress_indices(words.slots)],
            }
            yield pa.record_batch(row)

    def reassemble(layout: pa.Table, word_values: pa.Table) -> pa.Table:
        word_indices = (
            _decompress_indices(layout["slots"][0].as_py())
            if len(layout) == 1
            else None
        )
        if word_indices is None or len(word_values) != word_indices.max(initial=-1) + 1:
            raise RuntimeError("the texts changed between two passes over them")
        doc_ids = layout["doc_ids"][0].values
        offsets = layout["offsets"][0].values.to_numpy()
        sorted_values = word_values.sort_by("slot").drop_columns(
            ["home", "block", "slot"]
        )
        values = pa.record_batch(
            [column.combine_chunks() for column in sorted_values.columns],
            sorted_values.column_names,
        )
        return pa.Table.from_batches(
            assemble(doc_ids[doc_range], *chunk, values)
            for doc_range, *chunk in chunk_by_word_count(word_indices, offsets)
        )

    values_df = lookup(
        texts.mapInArrow(extract_distinct_words, "block long, slot int, word binary")
    )
    layouts_df = texts.mapInArrow(
        build_layouts,
        "block long, doc_ids array<long>, offsets array<long>, slots binary",
    )
    # Partition blocks by their source partition ID. Hash partitioning would send several partitions to one task.
    num_partitions = max(texts.rdd.getNumPartitions(), 1)
    source_partition = shiftright("block", _NAME_BITS).cast("int")
    partitioned_dfs = (
        df.withColumn("home", source_partition).repartitionById(num_partitions, "home")
        for df in (layouts_df, values_df)
    )
    layout_groups, value_groups = (
        df.groupBy("home", "block") for df in partitioned_dfs
    )
    return layout_groups.cogroup(value_groups).applyInArrow(reassemble, schema)


def _compress_indices(indices: np.ndarray) -> bytes:
    """Compress word indices to a size close to their entropy.

    Indices are assigned in order of first occurrence, so a first occurrence can be encoded as 0. Bytes are grouped
    into planes by significance and sorted by the next higher byte, which separates frequent words from rare ones
    for the compressor.
    """
    is_new = np.diff(np.maximum.accumulate(indices), prepend=np.int32(-1)) > 0
    planes = (
        np.where(is_new, 0, indices + 1)
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.copy()
    )
    for lower, higher in pairwise(planes[:3]):
        lower[:] = lower[np.argsort(higher, kind="stable")]
    return zstandard.compress(planes.tobytes())


def _decompress_indices(compressed: bytes) -> np.ndarray:
    planes = (
        np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1).copy()
    )
    for higher, lower in pairwise(planes[2::-1]):
        lower[np.argsort(higher, kind="stable")] = lower.copy()
    indices = planes.T.ravel().view("<i4")
    indices -= 1
    first_occurrences = np.flatnonzero(indices < 0)
    indices[first_occurrences] = np.arange(len(first_occurrences))
    return indices
