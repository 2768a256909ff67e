"""Incremental updates to stored results when a micro-batch contains late-arriving rows.

A watermark bounds state by dropping late rows. These helpers keep every row instead: a job
stores its history in day partitions and, for each batch, reads back only the affected days and
keys. None means nothing has been stored yet, so the initial load skips all lookups.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.clock import to_local_date
from tillhouse.operators.lookup import semi_join
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.time_joins import filter_near_events
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.streaming.memory import StateTable


def collect_day_partitions(df: DataFrame) -> list[str]:
    """Collect the distinct ``day`` values of ``df``. The result is bounded by the date range, not the row count."""
    return [row.day.isoformat() for row in df.select("day").distinct().collect()]


def get_time_range_filters(df: DataFrame, tolerance_ms: int) -> tuple[list[str], str]:
    """Return the days within ``tolerance_ms`` of any row's ``ts_ms``, and a ``ts_ms`` predicate for file skipping."""
    days_expr = f"explode(sequence({to_local_date(f'ts_ms - {tolerance_ms}')}, {to_local_date(f'ts_ms + {tolerance_ms}')})) AS day"
    agg_exprs = (
        "collect_set(string(day))",
        "coalesce(min(ts_ms), 0)",
        "coalesce(max(ts_ms), 0)",
    )
    days, min_ts, max_ts = (
        df.selectExpr(days_expr, "ts_ms").selectExpr(*agg_exprs).first()
    )
    return days, f"ts_ms BETWEEN {min_ts - tolerance_ms}L AND {max_ts + tolerance_ms}L"


def _find_related_rows(
    history_df: DataFrame, fresh: DataFrame, join_keys: Sequence[str], tolerance_ms: int
) -> DataFrame:
    matched_df = union_by_name(
        *(
            filter_near_events(history_df, fresh, [join_key], tolerance_ms)
            for join_key in join_keys
        )
    )
    return materialize(matched_df.distinct() if len(join_keys) > 1 else matched_df)


def read_nearby_history(
    table: Table,
    fresh: DataFrame,
    batch_id: int,
    join_keys: Sequence[str],
    tolerance_ms: int,
) -> DataFrame | None:
    """Read rows from earlier batches that match a row in ``fresh`` on any join key, within ``tolerance_ms``."""
    if batch_id == 0:
        return None
    days, time_filter = get_time_range_filters(fresh, tolerance_ms)
    return _find_related_rows(
        table.history(batch_id, days).filter(time_filter),
        fresh,
        join_keys,
        tolerance_ms,
    )


@dataclass(frozen=True)
class IntervalJoin:
    """An interval join between rows that satisfy ``is_subject`` (left side) and the other rows (right side).

    Two rows match if they share any join key in ``links`` and are within ``reach_ms`` of each other.
    """

    is_subject: str
    links: Sequence[str]
    reach_ms: int

    def rows_to_redo(
        self,
        table: Table,
        fresh: DataFrame,
        batch_id: int,
        left_table: Table | None = None,
    ) -> DataFrame:
        """Return the left rows that are new or have a new match, together with all their matching right rows.

        History is read from ``table``, and also from ``left_table`` if another job stores the left side.
        """
        if batch_id == 0:
            return fresh
        # `filter_near_events` may include left rows up to 2 * reach_ms away, whose matches can be reach_ms further.
        days, time_filter = get_time_range_filters(fresh, 3 * self.reach_ms)
        history_df = union_by_name(
            table.history(batch_id, days),
            left_table and left_table.history(partitions=days),
        ).filter(time_filter)
        is_right_side = f"NOT ({self.is_subject})"
        matched_left_df = _find_related_rows(
            history_df.filter(self.is_subject),
            fresh.filter(is_right_side),
            self.links,
            self.reach_ms,
        )
        affected_left_df = union_by_name(fresh.filter(self.is_subject), matched_left_df)
        return union_by_name(
            fresh,
            matched_left_df,
            _find_related_rows(
                history_df.filter(is_right_side),
                affected_left_df,
                self.links,
                self.reach_ms,
            ),
        )


def create_active_days_table(name: str, key: str) -> StateTable:
    """Define a state table that tracks the days on which each value of the string column ``key`` has rows."""
    schema = f"{key} string, day date"
    return StateTable(
        name, schema, key=(key, "day"), scope=(key,), merge=lambda df, _: df.distinct()
    )


@contextmanager
def earlier_rows(
    table: Table, days: StateTable, fresh: DataFrame, batch_id: int
) -> Iterator[DataFrame | None]:
    """Yield all rows from earlier batches that share a key with ``fresh``, reading only those keys' active ``days``."""
    with days.updating(fresh, batch_id) as (active_days_df, _):
        yield (
            None
            if active_days_df is None
            else semi_join(
                table.history(batch_id, collect_day_partitions(active_days_df)),
                active_days_df,
                days.scope,
            )
        )


def read_existing_rows(
    table: KeyedTable, fresh: DataFrame, batch_id: int
) -> DataFrame | None:
    """Read the rows for the keys in ``fresh`` as they were before this batch. The table key must include ``day``."""
    if batch_id == 0:
        return None
    history_df = table.history(batch_id, collect_day_partitions(fresh))
    candidates_df = fresh.filter(
        fresh["day"].cast("string").isin(table.partitions_of(history_df))
    )
    return table.merged(semi_join(history_df, candidates_df, table.key))


def upsert_and_compare(
    table: KeyedTable, df: DataFrame, batch_id: int
) -> tuple[DataFrame | None, DataFrame]:
    """Upsert ``df`` and return the affected rows before and after the upsert."""
    table.upsert(df, batch_id)
    batch_df = table.batch(batch_id)
    before_df = read_existing_rows(table, batch_df, batch_id)
    if before_df is None:
        return None, batch_df
    before_df = materialize(before_df)
    return before_df, table.merged(union_by_name(before_df, batch_df))


def upsert_superseding_rows(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Upsert only the rows that are new or supersede a stored row, so duplicates are never written."""
    if batch_id > 0:
        df = materialize(df.selectExpr("*", f"{batch_id}L AS revision"))
        candidates_df = union_by_name(read_existing_rows(table, df, batch_id), df)
        df = table.merged(candidates_df).filter(f"revision = {batch_id}")
    table.upsert(df, batch_id)


def build_signed_changelog(
    before_df: DataFrame | None, after_df: DataFrame
) -> DataFrame:
    """Union ``after_df`` (``sign`` 1) and ``before_df`` (``sign`` -1), so unchanged rows cancel out when summed."""
    retractions_df = (
        None if before_df is None else before_df.selectExpr("*", "-1 AS sign")
    )
    return union_by_name(after_df.selectExpr("*", "1 AS sign"), retractions_df)
