"""Byte-level BPE tokenization of a corpus, using a global shuffle of its distinct words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, struct
from pyspark.sql.types import BinaryType, StructType

from tillhouse.llm.corpus import read_table, get_tokenizer_path, flatten_row_struct
from tillhouse.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    rebatch_by_bytes,
)
from tillhouse.llm.kernels.byte_pairs import PreTokenizer, Vocabulary
from tillhouse.llm.word_lookup import BLOCK_BYTES, look_up_words
from tillhouse.session import store

_ENCODE_BLOCK_BYTES = 16 << 20
# Per-row overhead far exceeds the cost of a lookup, so explode this many ids per row and join each as its own column.
_IDS_PER_ROW = 8
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id``, token ``ids`` and ``packed_ids`` (little-endian int32).

    Texts are exploded into pre-tokens and their positions. Pre-tokens are shuffled and sorted across the corpus
    so that duplicates are co-located and encoded once; the ids are then mapped back to their positions.

    Null or empty texts produce no ids. Texts and pre-tokens are never truncated, and special token strings
    are treated as ordinary text. Rows with a null or duplicate id each produce their own result. Empty
    input produces no rows. Other columns are ignored.
    """
    id_dtype = np.min_scalar_type(len(vocabulary.tokens))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "word", _ENCODE_BLOCK_BYTES):
            words = batch["word"].dictionary_encode()
            ids, offsets = vocabulary.encode(words.dictionary)
            encoded = to_binary_array(ids.astype(id_dtype), offsets)
            yield batch.drop_columns("word").append_column(
                "ids", encoded.take(words.indices)
            )

    def encode_words(words_df: DataFrame) -> DataFrame:
        sorted_df = words_df.repartition("word").sortWithinPartitions("word")
        return sorted_df.mapInArrow(encode_batches, "block long, slot int, ids binary")

    def assemble_docs(
        doc_ids: pa.Array,
        slots: np.ndarray,
        offsets: np.ndarray,
        values: pa.RecordBatch,
    ) -> pa.RecordBatch:
        data, word_offsets = flatten_bytes(values["ids"].take(slots))
        ids = data.view(id_dtype).astype("<i4")
        doc_offsets = word_offsets[offsets] // id_dtype.itemsize
        id_lists = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "ids": id_lists,
                "packed_ids": to_binary_array(ids, doc_offsets),
            }
        )

    schema = "doc_id long, ids array<int>, packed_ids binary"
    return look_up_words(
        docs_df, PreTokenizer(), encode_words, assemble_docs, schema, block_bytes
    )


def build_token_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build the ``token_id`` to ``token_bytes`` lookup table. Its size depends on the vocabulary, not the corpus."""
    token_ids = np.arange(len(vocabulary.tokens), dtype=np.int32)
    table = pa.table({"token_id": token_ids, "token_bytes": vocabulary.tokens})
    return store(spark.createDataFrame(table).coalesce(1))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, replacing the ``ids`` array column with ``decoded``.

    The ids are exploded and broadcast-joined to the token table. This preserves ordering and partitioning,
    so they are reassembled without a shuffle. Null and empty arrays decode to empty bytes; a null or unknown
    id decodes to U+FFFD. Duplicate rows are preserved, and an existing ``decoded`` column is overwritten.
    """
    passthrough_cols = [
        df[index]
        for index, name in enumerate(df.columns)
        if name.lower() not in ("ids", "decoded")
    ]
    # The placeholder keeps the struct from being empty, and is replaced by the result.
    wrapped_df = df.select(
        struct(lit(True).alias("decoded"), *passthrough_cols).alias("row"), "ids"
    )
    chunk_starts = (
        f"explode(sequence(0, greatest(size(ids), 1) - 1, {_IDS_PER_ROW})) AS position"
    )
    tokens_df = wrapped_df.selectExpr("*", chunk_starts).selectExpr(
        "if(position = 0, row, NULL) AS row",
        "size(ids) - position AS remaining",
        *(
            f"get(ids, position + {offset}) AS id_{offset}"
            for offset in range(_IDS_PER_ROW)
        ),
    )
    lookup_df = build_token_table(df.sparkSession, vocabulary)
    byte_exprs = []
    for offset in range(_IDS_PER_ROW):
        tokens_df = tokens_df.join(
            broadcast(lookup_df.toDF(f"id_{offset}", f"bytes_{offset}")),
            f"id_{offset}",
            "left",
        )
        byte_exprs.append(
            f"if(remaining > {offset}, coalesce(bytes_{offset}, X'{_UNKNOWN_TOKEN.hex()}'), X'')"
        )
    token_bytes_df = tokens_df.selectExpr(
        "row", f"concat({', '.join(byte_exprs)}) AS token_bytes"
    )
    schema = StructType([token_bytes_df.schema["row"]]).add("decoded", BinaryType())
    return flatten_row_struct(
        token_bytes_df.mapInArrow(_concatenate_tokens, schema), "decoded"
    )


def _concatenate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's token bytes. ``row`` is non-null only in a document's first chunk."""
    pending_row, pending_bytes = None, bytearray()
    for batch in batches:
        data, offsets = flatten_bytes(batch["token_bytes"])
        start_indices = np.flatnonzero(
            batch["row"].is_valid().to_numpy(zero_copy_only=False)
        )
        doc_offsets = np.append(offsets[start_indices], len(data))
        pending_bytes += data[: doc_offsets[0]].data
        if len(start_indices):
            if pending_row is not None:
                yield pa.record_batch(
                    {"row": pending_row, "decoded": [bytes(pending_bytes)]}
                )
            doc_rows = batch["row"].take(start_indices)
            yield pa.record_batch(
                {
                    "row": doc_rows[:-1],
                    "decoded": to_binary_array(data, doc_offsets[:-1]),
                }
            )
            pending_row = doc_rows[-1:]
            pending_bytes = bytearray(data[doc_offsets[-2] :].data)
    if pending_row is not None:
        yield pa.record_batch({"row": pending_row, "decoded": [bytes(pending_bytes)]})


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of its ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded_df = encode_texts(
        read_table(spark, sf_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
    )
    decoded_df = decode_ids(encoded_df, vocabulary)
    return decoded_df.selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )
