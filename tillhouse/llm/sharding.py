"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Based on Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.llm.corpus import (
    read_table,
    ensure_deterministic,
    flatten_row_struct,
    sanitize_text,
)
from tillhouse.llm.kernels.hypergeometric import split_evenly, sample_allocation_row
from tillhouse.session import get_shuffle_partitions

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly at random into shards whose row counts differ by at most one.

    Adds ``shard`` and ``slot``, a contiguous zero-based position within the shard. Each shard is split into
    output partitions (``stretch``) about the size of an input partition, so no task handles a whole shard. Each
    input partition samples how many rows to send to each output partition and selects them by a local permutation.
    Each output partition is then permuted again, and the partitions are returned in shard and slot order. The
    result depends on the seed and the input partitioning, and is deterministic across task retries.

    Row contents do not affect placement: duplicates and rows with nulls, empty texts or very long texts each
    get their own slot. If there are fewer rows than shards, the trailing shards are empty. Empty input returns
    no rows. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    indexed = ensure_deterministic(df).select(
        monotonically_increasing_id().alias("number"), struct("*").alias("row")
    )
    row_counts = dict(
        indexed.groupBy(shiftright("number", _ROW_BITS)).count().collect()
    )
    source_sizes = np.array(
        [
            row_counts.get(source_id, 0)
            for source_id in range(max(row_counts, default=0) + 1)
        ]
    )
    partitions_per_shard = ceil(
        max(len(row_counts), get_shuffle_partitions(df.sparkSession)) / shards
    )
    target_sizes = np.array(
        [
            split_evenly(size, partitions_per_shard)
            for size in split_evenly(int(source_sizes.sum()), shards)
        ]
    )
    first_slots = (target_sizes.cumsum(axis=1) - target_sizes).ravel()

    @arrow_udf("stretch int, first_slot long")
    def assign_partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assignments = None
        for batch in batches:
            source_ids, positions = np.divmod(batch.to_numpy(), 1 << _ROW_BITS)
            if assignments is None:
                source_id = int(source_ids[0])
                rows_per_target = sample_allocation_row(
                    source_sizes, target_sizes.ravel(), source_id, seed
                )
                target_ids = np.repeat(
                    np.arange(target_sizes.size, dtype=np.int32), rows_per_target
                )
                assignments = np.random.default_rng(
                    [seed, source_id, source_id + 1]
                ).permutation(target_ids)
            batch_targets = assignments[positions]
            yield pa.StructArray.from_arrays(
                [batch_targets, first_slots[batch_targets]], ["stretch", "first_slot"]
            )

    with_targets = indexed.withColumn("to", assign_partitions("number")).select(
        "number", "row", "to.*"
    )
    repartitioned = with_targets.repartitionById(target_sizes.size, "stretch")
    shuffle_window = Window.partitionBy("stretch").orderBy(
        xxhash64(lit(seed), "number"), "number"
    )
    sharded = repartitioned.select(
        "row",
        expr(f"int(stretch DIV {partitions_per_shard})").alias("shard"),
        (col("first_slot") + row_number().over(shuffle_window) - 1).alias("slot"),
    )
    return flatten_row_struct(sharded, "shard", "slot")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count, with each text's post-shuffle size and checksum."""
    sharded = shuffle_into_shards(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), shards=8
    )
    return sharded.select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
