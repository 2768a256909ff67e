"""Bin-pack tokenized documents into training sequences, splitting only those longer than one sequence."""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from pyspark.sql.types import LongType, StructType

from tillhouse.llm.corpus import (
    select_id_and_text,
    read_table,
    ensure_deterministic,
    get_tokenizer_path,
    flatten_row_struct,
)
from tillhouse.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.kernels.bin_completion import BinCompletion, best_fit_decreasing
from tillhouse.llm.kernels.byte_pairs import PreTokenizer, Vocabulary
from tillhouse.llm.kernels.words import chunk_by_word_count, index_words

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BLOCK_BYTES = 32 << 20


def split_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` ids; only the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text
    yields one chunk containing only ``end_id``, and long texts are not truncated. Special token strings are encoded
    as ordinary text. Rows with a null or duplicate id are chunked independently. Other columns are ignored.
    """
    pre_tokenizer = PreTokenizer()

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            words = index_words(batch["text"], pre_tokenizer)
            encoded = to_binary_array(*vocabulary.encode(words.distinct))
            for doc_slice, word_ids, offsets in chunk_by_word_count(
                words.slots, words.offsets
            ):
                data, word_offsets = flatten_bytes(encoded.take(word_ids))
                doc_offsets = word_offsets[offsets] // 4
                token_ids = np.insert(
                    data.view(np.int32), doc_offsets[1:], end_id
                ).astype("<u4")
                yield _build_chunk_batch(
                    batch["doc_id"][doc_slice],
                    token_ids,
                    np.diff(doc_offsets) + 1,
                    capacity,
                )

    return select_id_and_text(docs).mapInArrow(tokenize_and_chunk, _PIECES_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.where(
        chunk_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
    )
    chunk_offsets = lengths_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "ids": to_binary_array(token_ids, chunk_offsets),
        }
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_size: int = 20_000, steps_per_chunk: int = 3
) -> DataFrame:
    """Bin-pack chunks into sequences, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Each full chunk is its own sequence. Partial chunks are hash-partitioned into groups of about ``group_size``,
    regardless of source or length. Within each group, best-fit decreasing gives an initial solution, which bin
    completion improves until it proves optimality or exhausts its step budget. A group rarely uses more than one
    sequence above its lower bound.

    Only ``length`` is read; if it is null or outside 1 to ``capacity``, both output columns are null. Duplicate
    chunks are placed separately. Empty input returns no rows. Other columns are passed through, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    wrapped = ensure_deterministic(
        chunks.select(
            struct("*").alias("row"), col("length").cast("long").alias("size")
        )
    )
    is_partial = col("size").between(1, capacity - 1).eqNullSafe(True)
    num_groups = max(1, ceil(wrapped.filter(is_partial).count() / group_size))
    indexed = wrapped.withColumn("number", monotonically_increasing_id())

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        first_items, offsets = _assign_bins(
            group["size"].to_numpy(), capacity, steps_per_chunk * max(len(group), 2_000)
        )
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": group["number"].take(first_items),
                "offset": offsets,
            }
        )

    schema = (
        StructType([indexed.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    partial_chunks = indexed.filter(is_partial).withColumn(
        "group", pmod(F.hash("number"), lit(num_groups))
    )
    packed = (
        partial_chunks.repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    full_or_invalid = indexed.filter(~is_partial).selectExpr(
        "row",
        f"if(size = {capacity}, number, NULL) AS sequence_id",
        f"if(size = {capacity}, 0L, NULL) AS offset",
    )
    return flatten_row_struct(
        packed.unionByName(full_or_invalid), "sequence_id", "offset"
    )


def _assign_bins(
    sizes: np.ndarray, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins. For each item, return the index of its bin's first item and its own offset in the bin."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    items_by_size = defaultdict(list)
    for item, size in enumerate(sizes.tolist()):
        items_by_size[size].append(item)
    first_items = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    for bin_item_sizes in BinCompletion(counts, max_steps).improve(
        best_fit_decreasing(counts)
    ):
        items = [items_by_size[size].pop() for size in bin_item_sizes]
        first_items[items], offsets[items] = (
            items[0],
            lengths_to_offsets(bin_item_sizes)[:-1],
        )
    return first_items, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to 2048-token sequences, replacing each chunk's token ids with a CRC32 checksum."""
    vocabulary = Vocabulary.from_json(get_tokenizer_path("byte_bpe_50k.json"))
    chunks = split_into_chunks(docs, vocabulary, SEQUENCE_TOKENS, end_id=0)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_plan` on the documents table."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))
