"""Detect hot keys that are too large for one task and split them into ordered range buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, spark_partition_id, xxhash64

from tillhouse.operators.sizes import estimate_source_bytes
from tillhouse.session import materialize

# A key is hot if it has more rows than an average shuffle partition, and more than this minimum.
HOT_KEY_ROWS_SETTING = "spark.tillhouse.minHotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key ranked below this cutoff accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_RANGE_BUCKETS = 20_000

_MIN_PARTITIONS = 8
_MIN_RANGE_BUCKET_BYTES = 1 << 18
_SAMPLES_PER_HOT_KEY = 100
# Inputs smaller than this many bytes times the minimum hot key row count are not worth sampling.
_STORED_BYTES_PER_ROW = 128


def _get_partition_count(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_PARTITIONS
    )


def _estimate_range_bucket_count(df: DataFrame) -> int:
    buckets_by_size = max(
        estimate_source_bytes(df) // _MIN_RANGE_BUCKET_BYTES, 2 * _MIN_PARTITIONS
    )
    return min(buckets_by_size, 2 * _get_partition_count(df), MAX_RANGE_BUCKETS)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], sample_by: str = "msg_id"
) -> list[int]:
    """Return the hashes of keys that, based on a sample, have more rows than one task should sort.

    The result only selects between two exact plans, so a bad estimate affects performance, not correctness.
    Rows are sampled by a hash of ``sample_by``, so Spark can filter them before parsing any payload.
    """
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if estimate_source_bytes(df) < min_rows * _STORED_BYTES_PER_ROW:
        return []
    sample_interval = max(1, min_rows // _SAMPLES_PER_HOT_KEY)
    sample = df.filter(f"pmod(xxhash64({sample_by}), {sample_interval}) = 0").select(
        xxhash64(*key).alias("hash")
    )
    # The rollup adds a grand total row with a null hash, which has the largest count.
    key_counts = sample.rollup("hash").agg(
        expr(f"count(*) * {sample_interval} AS row_ct")
    )
    top_counts = dict(
        key_counts.orderBy(desc("row_ct")).limit(MAX_HOT_KEYS + 1).collect()
    )
    threshold = max(min_rows, top_counts.pop(None, 0) / _get_partition_count(df))
    return [key_hash for key_hash, row_ct in top_counts.items() if row_ct > threshold]


def assign_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a bucket ID, ``slice_no``, that increases with ``order``. ``df`` is read twice and should be materialized.

    Buckets are ranges of roughly equal size, so even copies of one message with the same timestamp are spread out.
    The result is materialized because a retried range partitioning could sample different boundaries.
    """
    partitioned_df = df.repartitionByRange(_estimate_range_bucket_count(df), *order)
    return materialize(partitioned_df.withColumn("slice_no", spark_partition_id()))


def repartition_by_range_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Give each range bucket its own partition. Hashing would put several in one task and leave others idle."""
    return bucketed_df.repartitionById(
        _estimate_range_bucket_count(bucketed_df), "slice_no"
    )


def split_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    hot_key_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys, assigning range buckets to the latter."""
    df = materialize(df)
    is_hot = xxhash64(*key).isin(*hot_key_hashes)
    return df.filter(~is_hot), assign_range_buckets(df.filter(is_hot), [*key, *order])
