"""Skew-tolerant window functions over each key's ordered rows.

Regular keys use a standard window. Hot keys are split into range buckets that are windowed
separately, and a summary with one row per bucket propagates values across bucket boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillhouse.operators.hot_keys import (
    assign_range_buckets,
    find_hot_keys,
    split_hot_keys,
    repartition_by_range_bucket,
)
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.session import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowExpression:
    """SQL templates for a value computed from the other rows with the same key.

    ``over_rows`` computes it within a window, ``of_slice`` aggregates a range bucket into one summary row,
    and ``joined`` merges the result from the row's own bucket with the result from the other buckets.
    """

    value: str
    over_rows: str
    of_slice: str
    joined: str


def previous(value: str) -> WindowExpression:
    """Build an expression for the last non-null ``value`` in the preceding rows."""
    return WindowExpression(
        value,
        over_rows=f"last({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        of_slice="max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
        joined="coalesce({own}, {others})",
    )


def following(value: str) -> WindowExpression:
    """Build an expression for the first non-null ``value`` in the following rows."""
    return WindowExpression(
        value,
        over_rows="lead({value}) IGNORE NULLS OVER ({window})",
        of_slice="min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
        joined="coalesce({own}, {others})",
    )


def max_before(value: str) -> WindowExpression:
    """Build an expression for the maximum ``value`` over the preceding rows."""
    return WindowExpression(
        value,
        over_rows=f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        of_slice="max({value})",
        joined="greatest({own}, {others})",
    )


def sum_before(value: str) -> WindowExpression:
    """Build an expression for the sum of ``value`` over the preceding rows (0 for the first row)."""
    return WindowExpression(
        value,
        over_rows=f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME}), 0)",
        of_slice="sum({value})",
        joined="{own} + {others}",
    )


def add_window_columns(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, WindowExpression],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add a column for each named `WindowExpression`. Later passes may reference columns from earlier ones.

    ``order`` is ascending, and its last column must be unique within a key. Hot keys are detected unless
    ``hot`` is provided. An empty ``key`` defines a global window, which is always range-bucketed.
    """
    if not key:
        bucketed_df = assign_range_buckets(
            materialize(df.selectExpr("*", "0 AS _timeline")), order
        )
        return _apply_windows_by_range_bucket(
            bucketed_df, ["_timeline"], order, passes
        ).drop("_timeline")
    if hot is None:
        hot = find_hot_keys(df, key, sample_by=order[-1])
    if not hot:
        return _apply_windows_by_key(df, key, order, passes)
    regular_df, bucketed_df = split_hot_keys(df, key, order, hot)
    return _apply_windows_by_key(regular_df, key, order, passes).unionByName(
        _apply_windows_by_range_bucket(bucketed_df, key, order, passes)
    )


def add_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each key."""
    counted_df = add_window_columns(df, key, order, {"rows_before": sum_before("1")})
    return counted_df.selectExpr(*df.columns, "rows_before + 1 AS rank_no")


def join_range_bucket_summary(
    bucketed_df: DataFrame, summary_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join range-bucketed rows to ``summary_df``, which has one row per key and bucket.

    Buckets are contiguous ranges, so the broadcast summary has at most MAX_RANGE_BUCKETS + MAX_HOT_KEYS rows.
    """
    aliases = {name: f"_summary_{name}" for name in (*key, "slice_no")}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return bucketed_df.join(
        broadcast(summary_df.withColumnsRenamed(aliases)), join_condition
    ).drop(*aliases.values())


def _window_spec(key: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"


def _apply_windows_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    passes: Sequence[Mapping[str, WindowExpression]],
) -> DataFrame:
    window = _window_spec(key, order)
    for window_exprs in passes:
        columns = [
            f"{expr.over_rows.format(value=expr.value, window=window)} AS {name}"
            for name, expr in window_exprs.items()
        ]
        df = df.selectExpr("*", *columns)
    return df


def _apply_windows_by_range_bucket(
    bucketed_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    passes: Sequence[Mapping[str, WindowExpression]],
) -> DataFrame:
    sort_key = f"struct({', '.join(order)})"
    bucket_window = _window_spec([*key, "slice_no"], order)
    cross_bucket_window = _window_spec(key, ["slice_no"])
    repartitioned_df = repartition_by_range_bucket(bucketed_df)
    for window_exprs in passes:
        bucket_aggs = []
        cross_bucket_exprs = []
        output_exprs = []
        for name, expr in window_exprs.items():
            bucket_aggs.append(
                f"{expr.of_slice.format(value=expr.value, position=sort_key)} AS {name}"
            )
            cross_bucket_exprs.append(
                f"{expr.over_rows.format(value=name, window=cross_bucket_window)} AS _others_{name}"
            )
            in_bucket_expr = expr.over_rows.format(
                value=expr.value, window=bucket_window
            )
            output_exprs.append(
                f"{expr.joined.format(own=in_bucket_expr, others=f'_others_{name}')} AS {name}"
            )
        summary_df = aggregate_by_key(
            bucketed_df, [*key, "slice_no"], *bucket_aggs
        ).selectExpr(*key, "slice_no", *cross_bucket_exprs)
        bucketed_df = repartitioned_df = join_range_bucket_summary(
            repartitioned_df, summary_df, key
        ).selectExpr(*bucketed_df.columns, *output_exprs)
    return bucketed_df.drop("slice_no")
