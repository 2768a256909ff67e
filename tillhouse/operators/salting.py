"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from tillhouse.operators.sizes import can_broadcast
from tillhouse.session import get_shuffle_partitions

# The list of salted keys is broadcast. Any key ranked below this cutoff has less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
# Each salt replicates the key's right-side rows once. This keeps the replicas to about 1% of all rows.
ROWS_PER_SALT = 100
_MAX_SALTS_PER_PARTITION = 8


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, which has few rows per key, spreading hot keys across tasks.

    ``how`` is inner, left, left_semi or left_anti. ``right`` is broadcast if it is small enough. Otherwise
    the rows of each hot key are salted with a hash of the ``salt_by`` column, and the matching ``right`` rows
    are replicated per salt. Counting keys takes an extra scan of ``left``, unless the ``counted_in`` column
    of ``right`` already holds the counts. No particular session configuration is required.
    """
    if can_broadcast(right):
        return left.join(broadcast(right), list(key), how)
    # Equal values of different types hash differently, so cast the join key to the same type on both sides.
    key_hash = xxhash64(
        *(col(name).try_cast(left.schema[name].dataType) for name in key)
    )
    if counted_in:
        key_counts = right.select(
            key_hash.alias("_key_hash"), col(counted_in).alias("count")
        )
    else:
        key_counts = left.groupBy(key_hash.alias("_key_hash")).count()
    hot_keys = (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )
    max_salts = _MAX_SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    salt_counts = hot_keys.selectExpr(
        "_key_hash", f"int(least(ceil(count / {ROWS_PER_SALT}), {max_salts})) AS _salts"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(salt_counts), key_hash == col("_key_hash"), "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop(
            "_key_hash", "_salts"
        )

    salted_left = add_salt(left, f"pmod(hash({salt_by}), coalesce(_salts, 1))")
    replicated_right = add_salt(right, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_left.join(replicated_right, [*key, "_salt"], how).drop("_salt")
