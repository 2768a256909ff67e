"""Tumbling-window report tables, stored as JSON Lines, with support for late corrections."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.clock import (
    SECOND_MS,
    format_local_datetime,
    to_local_date,
    day_text,
    window_start,
)
from tillhouse.operators.merging import latest, union_by_name, aggregate_by_key
from tillhouse.session import materialize
from tillhouse.sinks.external import to_kafka_messages
from tillhouse.sinks.tables import KeyedTable
from tillhouse.streaming.incremental import read_existing_rows
from tillhouse.streaming.jobs import TableJob, Warehouse


def build_window_columns(
    start_ms: str, length_ms: int, day_label: Callable[[str], str] = day_text
) -> list[str]:
    """Return SQL expressions for a window's start (``stt``), end (``edt``) and start date (``cur_date``)."""
    return [
        f"{format_local_datetime(start_ms)} AS stt",
        f"{format_local_datetime(f'{start_ms} + {length_ms}')} AS edt",
        f"{day_label(to_local_date(start_ms))} AS cur_date",
    ]


@dataclass(frozen=True, kw_only=True)
class WindowReport(KeyedTable):
    """Running aggregates per window and group. Create one with `create_window_report`.

    Each batch writes complete updated rows for the affected windows, so the output can be
    loaded directly into any store that upserts by key.
    """

    length_ms: int
    groups: Sequence[str]
    measures: Mapping[str, str]
    day_label: Callable[[str], str]

    def add(
        self,
        deltas_df: DataFrame,
        batch_id: int,
        event_time_col: str,
        add_labels: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Aggregate ``deltas_df`` into the report's windows by ``event_time_col``. Deltas may be negative.

        ``add_labels`` supplies the report's label columns; it receives one row per window and group.
        """
        totals_df = self._totals(
            deltas_df, f"{window_start(event_time_col, self.length_ms)} AS window_ms"
        )
        if batch_id > 0:
            totals_df = materialize(totals_df)
            totals_df = self._totals(
                union_by_name(read_existing_rows(self, totals_df, batch_id), totals_df),
                "window_ms",
            )
        report_df = totals_df.selectExpr(
            "*", *build_window_columns("window_ms", self.length_ms, self.day_label)
        )
        self.write(add_labels(report_df) if add_labels else report_df, batch_id)

    def _totals(self, df: DataFrame, window_expr: str) -> DataFrame:
        agg_exprs = [
            f"{agg_func}({name}) AS {name}" for name, agg_func in self.measures.items()
        ]
        totals_df = aggregate_by_key(df, [window_expr, *self.groups], *agg_exprs)
        return totals_df.selectExpr("*", f"{to_local_date('window_ms')} AS day")


def create_window_report(
    name: str,
    seconds: int,
    sums: Mapping[str, str],
    groups: Sequence[str] = (),
    labels: Sequence[str] = (),
    maxima: Mapping[str, str] | None = None,
    visible: str = "true",
    day_label: Callable[[str], str] = day_text,
) -> WindowReport:
    """Define a report. ``groups`` and ``labels`` are string columns; ``sums`` and ``maxima`` map columns to types."""
    maxima = maxima or {}
    column_types = dict.fromkeys(
        ("stt", "edt", "cur_date", *groups, *labels), "string"
    ) | {**sums, **maxima}
    column_types |= {"window_ms": "bigint", "revision": "bigint", "day": "date"}
    return WindowReport(
        name,
        ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        ),
        format="json",
        partition_by="day",
        key=("day", "window_ms", *groups),
        merge=partial(latest, order=["revision"]),
        visible=visible,
        length_ms=seconds * SECOND_MS,
        groups=groups,
        measures=dict.fromkeys(sums, "try_sum") | dict.fromkeys(maxima, "max"),
        day_label=day_label,
    )


class WindowJob(TableJob):
    """A job that maintains a window report.

    ``window_seconds`` overrides the declared window duration and must then stay the same across restarts.
    """

    publishes = "report"
    report: WindowReport

    def __init__(self, warehouse: Warehouse, window_seconds: int | None = None) -> None:
        super().__init__(warehouse)
        if window_seconds:
            self.report = replace(self.report, length_ms=window_seconds * SECOND_MS)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("window_ms", "day", "revision")

    def outgoing(self, df: DataFrame) -> DataFrame:
        """Build Kafka messages keyed by window start and group, using epoch milliseconds as local times can repeat."""
        key, value = (
            ", ".join(cols)
            for cols in (("window_ms", *self.report.groups), self.present(df).columns)
        )
        return to_kafka_messages(
            df, f"'{self.name}'", f"to_json(struct({key}))", f"to_json(struct({value}))"
        )
