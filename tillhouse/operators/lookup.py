"""Dimension lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.operators.sizes import can_broadcast
from tillhouse.session import materialize


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast threshold, otherwise prepare it for a shuffle join.

    A DataFrame computed from large sources is materialized first. This reveals its actual size and gives
    it its own shuffle, which adaptive query execution needs in order to split a skewed join key.
    """
    if can_broadcast(df):
        return broadcast(df)
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if can_broadcast(materialized_df)
        else materialized_df
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``dimension``, which must have one row per key. Null keys never match.

    Uses a broadcast join if the dimension is small enough, and a shuffle join otherwise.
    """
    return df.join(_broadcast_if_small(dimension), list(on), how)


def split_by_key_match(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a matching key in ``other_df``, using null-safe equality."""
    other_keys = _broadcast_if_small(
        other_df.selectExpr(*(f"{name} AS _other_{name}" for name in key)).distinct()
    )
    join_condition = expr(" AND ".join(f"{name} <=> _other_{name}" for name in key))
    return df.join(other_keys, join_condition, "left_semi"), df.join(
        other_keys, join_condition, "left_anti"
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that have a matching key in ``other_df``."""
    return split_by_key_match(df, other_df, key)[0]
