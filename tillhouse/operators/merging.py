"""Deduplicate and merge rows by key.

These are plain aggregations, so each task partially aggregates before the shuffle and a hot key
costs no more than any other. They are also associative and preserve the input columns, so merging
new rows incrementally gives the same result as merging everything at once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: str
) -> DataFrame:
    """Group by ``key`` and compute ``aggregates``, both given as SQL expressions."""
    return rows.groupBy(*map(expr, key)).agg(*map(expr, aggregates))


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union ``dfs`` by column name, skipping None and filling missing columns with nulls."""
    inputs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(name for name in rows.columns if name not in key)
    selected_df = aggregate_by_key(
        rows,
        key,
        f"{agg_func}(struct({value_columns}), struct({', '.join(order)})) AS picked",
    )
    return selected_df.selectExpr(*key, "picked.*")


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _select_row_per_key(rows, key, order, "max_by")


def earliest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _select_row_per_key(rows, key, order, "min_by")


def combine(
    rows: DataFrame, key: Sequence[str], using: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge rows by key, aggregating each column with its function in ``using`` (``max`` by default)."""
    using = using or {}
    value_columns = [name for name in rows.columns if name not in key]
    return aggregate_by_key(
        rows,
        key,
        *(f"{using.get(name, 'max')}({name}) AS {name}" for name in value_columns),
    )


def versioned_value(value: str) -> str:
    """Build a SQL expression that versions ``value`` by ``ts_ms`` and ``msg_id``. Null values stay null.

    The ``max`` of versioned values is the latest non-null one, which makes `combine` a partial update.
    """
    return f"if(({value}) IS NULL, NULL, struct(ts_ms, msg_id, {value} AS value))"


def versioned_type(data_type: str) -> str:
    """Return the SQL type of a `versioned_value` column."""
    return f"struct<ts_ms: bigint, msg_id: bigint, value: {data_type}>"


def top(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key by ``order``, with their rank in ``rank_no``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent in full to one task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS rank_no").filter(f"rank_no <= {limit}")
