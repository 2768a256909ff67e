"""Changelog of the cart lake table, with before and after row images for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import MINUTE_MS, window_start
from tillhouse.operators.lookup import semi_join
from tillhouse.operators.merging import combine, latest, union_by_name
from tillhouse.plans.facts.carts import (
    LAKE_COLUMNS,
    LAKE_SCHEMA,
    CartLake,
    parse_lake_updates,
)
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.jobs import TableJob

_VERSION_KEY = ("id", "ds", "version_ms")
_ROW_TYPE = f"struct<ts_ms: bigint, {', '.join(f'{name}: {dtype}' for name, (dtype, _) in LAKE_COLUMNS.items())}>"


def build_row_versions(minute_updates: DataFrame) -> DataFrame:
    """Build the before (``old``) and after (``new``) images of each lake row from its merged per-minute updates.

    The input has one row per key per minute with changes, so window partitions stay small even for hot keys.
    """
    running_window = "OVER (PARTITION BY id, ds ORDER BY version_ms)"
    latest_values = ", ".join(
        f"(max({name}) {running_window}).value AS {name}" for name in LAKE_COLUMNS
    )
    states = minute_updates.selectExpr(
        *_VERSION_KEY,
        f"struct(max(ts_ms) {running_window} AS ts_ms, {latest_values}) AS new",
    )
    return states.selectExpr("*", f"lag(new) {running_window} AS old")


class CartLakeChangelog(TableJob):
    """Publish the cart lake table's changes per minute of arrival time: +I for inserts, -U and +U for updates.

    A minute that spans several batches is revised, so the result does not depend on batch boundaries.
    """

    name = "cart_lake_changelog"
    publishes = "changelog"
    public_key = (*_VERSION_KEY, "row_kind")
    minutes = KeyedTable(
        "dwd_cart_lake_minutes",
        f"{LAKE_SCHEMA}, version_ms bigint",
        partition_by="ds",
        key=_VERSION_KEY,
        merge=combine,
    )
    changelog = KeyedTable(
        "dwd_cart_lake_changelog",
        f"id bigint, ds string, version_ms bigint, new {_ROW_TYPE}, old {_ROW_TYPE}, revision bigint",
        partition_by="ds",
        key=_VERSION_KEY,
        merge=partial(latest, order=["revision"]),
        visible="NOT old <=> new",
    )

    def upstream(self) -> list[CartLake]:
        return [CartLake(self.house)]

    def source(self) -> DataFrame:
        minute_end = (
            f"{window_start('arrival_ms', MINUTE_MS)} + {MINUTE_MS} AS version_ms"
        )
        return parse_lake_updates(self.inputs.stream(CHANGE_TOPIC)).selectExpr(
            "*", minute_end
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.minutes.upsert(batch, batch_id)
        incoming = self.minutes.batch(batch_id)
        if batch_id == 0:
            self.changelog.write(build_row_versions(incoming), batch_id)
            return
        history = self.minutes.history(
            batch_id, [row.ds for row in incoming.select("ds").distinct().collect()]
        )
        before = materialize(
            self.minutes.merged(semi_join(history, incoming, ["id", "ds"]))
        )
        after = self.minutes.merged(union_by_name(before, incoming))
        self.changelog.write(
            build_row_versions(after).subtract(build_row_versions(before)), batch_id
        )

    def present(self, df: DataFrame) -> DataFrame:
        unpivot_expr = (
            "stack(2, '-U', old, if(old IS NULL, '+I', '+U'), new) AS (row_kind, row)"
        )
        entries = df.selectExpr(*_VERSION_KEY, unpivot_expr).filter("row IS NOT NULL")
        return entries.selectExpr("version_ms", "row_kind", "id", "ds", "row.*")

    def since(self, version_ms: int) -> DataFrame:
        """Return changelog entries at or after ``version_ms``. Predicate pushdown skips older files."""
        return self.result().filter(f"version_ms >= {int(version_ms)}L")


def cart_lake_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart lake table's net inserts and updates for each minute of arrival time."""
    return CartLakeChangelog.run_once(spark, data_dir)
