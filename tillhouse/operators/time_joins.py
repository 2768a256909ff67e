"""Joins on a key and an event-time range. Both sides must have ``ts_ms`` and ``msg_id`` columns.

Bounds are inclusive, and null join keys never match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.clock import period_index
from tillhouse.operators.hot_keys import find_hot_keys
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.operators.timeline import add_window_columns, following, previous


def _keys_not_null(on: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in on)


def join_latest(
    rows: DataFrame,
    partners: Mapping[str, DataFrame],
    on: Sequence[str],
    behind_ms: int | None = None,
    ahead_ms: int = 0,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column per entry in ``partners`` with each row's latest match, or null if none.

    A match must fall between ``behind_ms`` before the row and ``ahead_ms`` after it; the defaults make
    this an as-of join. It uses a window over the union of all inputs to avoid generating candidate pairs.
    ``keys_from`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to scan for hot keys.
    """
    key_dfs = [rows if keys_from is None else keys_from, *partners.values()]
    hot_keys = find_hot_keys(
        union_by_name(*(df.selectExpr(*on, "msg_id") for df in key_dfs)), on
    )
    right_dfs = [
        df.filter(_keys_not_null(on)).selectExpr(
            *on, "ts_ms AS _at_ms", "false AS _asks", "msg_id", f"struct(*) AS {name}"
        )
        for name, df in partners.items()
    ]
    combined_df = union_by_name(
        rows.selectExpr("*", f"ts_ms + {ahead_ms} AS _at_ms", "true AS _asks"),
        *right_dfs,
    )
    window_exprs = {f"_latest_{name}": previous(name) for name in partners}
    windowed_df = add_window_columns(
        combined_df, on, ["_at_ms", "_asks", "msg_id"], window_exprs, hot=hot_keys
    ).filter("_asks")
    lower_bound_ms = "NULL" if behind_ms is None else f"ts_ms - {behind_ms}"
    match_exprs = [
        f"if(_latest_{name}.ts_ms < {lower_bound_ms}, NULL, _latest_{name}) AS {name}"
        for name in partners
    ]
    return windowed_df.selectExpr(*rows.columns, *match_exprs)


def join_asof_forward(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    name: str,
    ahead_ms: int,
    ties: str = "msg_id",
) -> DataFrame:
    """Add a struct column with the earliest match between each row's timestamp and ``ahead_ms`` later.

    Matches with the same timestamp are resolved by the smallest ``ties`` value.
    """
    right_df = partners.filter(_keys_not_null(on)).selectExpr(
        *on,
        "ts_ms",
        "true AS _offers",
        f"{ties} AS _tie",
        "msg_id",
        f"struct(*) AS {name}",
    )
    combined_df = union_by_name(rows.selectExpr("*", "false AS _offers"), right_df)
    windowed_df = add_window_columns(
        combined_df,
        on,
        ["ts_ms", "_offers", "_tie", "msg_id"],
        {"_next": following(name)},
    )
    match_expr = f"if(_next.ts_ms <= ts_ms + {ahead_ms}, _next, NULL) AS {name}"
    return windowed_df.filter("NOT _offers").selectExpr(*rows.columns, match_expr)


def join_within(
    rows: DataFrame, partners: DataFrame, on: Sequence[str], name: str, reach_ms: int
) -> DataFrame:
    """Interval-join each row to every match within ``reach_ms``, added as the struct column ``name``.

    The join key includes a time bucket, which distributes hot keys and avoids comparing distant rows.
    Salting handles skew within a single bucket.
    """
    bucket_ms = 2 * reach_ms + 1
    first_bucket, last_bucket = (
        period_index(f"ts_ms {sign} {reach_ms}", bucket_ms) for sign in "-+"
    )
    left_df = rows.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS _period"
    )
    right_df = partners.selectExpr(
        *on, f"{period_index('ts_ms', bucket_ms)} AS _period", f"struct(*) AS {name}"
    )
    joined_df = salted_join(left_df, right_df, [*on, "_period"], "msg_id")
    return joined_df.filter(f"abs({name}.ts_ms - ts_ms) <= {reach_ms}").drop("_period")


def join_first_within(
    rows: DataFrame, partners: DataFrame, on: Sequence[str], name: str, reach_ms: int
) -> DataFrame:
    """Join like `join_within`, but keep only each row's match with the lowest ``msg_id``.

    The other pairs are never generated. A row's interval covers the end of one time bucket and the start
    of the next, so two running minima find the match. Pre-aggregating by timestamp bounds the bucket size.
    """
    first_match = f"min_by({name}, {name}.msg_id)"
    bounds_df = rows.selectExpr(
        *on, "ts_ms", "explode(array(-1, 1)) AS _side"
    ).selectExpr(*on, f"ts_ms + _side * {reach_ms} AS _at_ms", "_side")
    right_df = partners.selectExpr(
        *on, "ts_ms AS _at_ms", "0 AS _side", f"struct(*) AS {name}"
    )
    combined_df = union_by_name(bounds_df, right_df).filter(_keys_not_null(on))
    partition_clause = (
        f"PARTITION BY {', '.join(on)}, {period_index('_at_ms', 2 * reach_ms + 1)}"
    )
    running_min_df = aggregate_by_key(
        combined_df, [*on, "_at_ms", "_side"], f"{first_match} AS {name}"
    ).selectExpr(
        *on,
        "_side",
        f"_at_ms - _side * {reach_ms} AS ts_ms",
        f"""if(_side < 0,
            {first_match} OVER ({partition_clause} ORDER BY _at_ms DESC, _side DESC ROWS UNBOUNDED PRECEDING),
            {first_match} OVER ({partition_clause} ORDER BY _at_ms, _side ROWS UNBOUNDED PRECEDING)) AS {name}""",
    )
    matches_df = running_min_df.filter(f"_side <> 0 AND {name} IS NOT NULL")
    return join_dimension(
        rows,
        aggregate_by_key(matches_df, [*on, "ts_ms"], f"{first_match} AS {name}"),
        [*on, "ts_ms"],
        "inner",
    )


def filter_near_events(
    rows: DataFrame, events_df: DataFrame, on: Sequence[str], reach_ms: int
) -> DataFrame:
    """Keep all rows within ``reach_ms`` of an event with the same key; rows up to twice as far may also pass."""
    time_bucket = period_index("ts_ms", reach_ms)
    nearby_buckets_df = events_df.selectExpr(
        *on, f"explode(sequence({time_bucket} - 1, {time_bucket} + 1)) AS _period"
    ).distinct()
    bucketed_df = rows.selectExpr("*", f"{time_bucket} AS _period")
    return join_dimension(
        bucketed_df, nearby_buckets_df, [*on, "_period"], "left_semi"
    ).drop("_period")
