"""A CDC feed that starts with an initial snapshot so consumers can bootstrap from empty state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import quote
from tillhouse.operators.merging import union_by_name
from tillhouse.sinks.tables import Table
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.jobs import TableJob, Warehouse

PRODUCT_TABLES = ("sku_info", "spu_info", "base_trademark")
INITIAL_SNAPSHOT_MS = 1_740_150_000_000


def build_snapshot_envelopes(
    df: DataFrame, source_table: str, snapshot_ms: int
) -> DataFrame:
    """Convert table rows to snapshot read events in the change topic's envelope format."""
    envelope_expr = f"""struct(
        CAST(NULL AS string) AS before,
        struct(*) AS after,
        struct({quote(source_table)} AS table) AS source,
        'r' AS op,
        {snapshot_ms}L AS ts_ms)"""
    return df.selectExpr(
        f"{quote(source_table)} AS source_table",
        "CAST(id AS string) AS row_id",
        "CAST(NULL AS bigint) AS msg_id",
        "'r' AS op",
        f"{snapshot_ms}L AS ts_ms",
        f"to_json({envelope_expr}, map('ignoreNullFields', 'false')) AS payload",
    )


class ChangeFeed(TableJob):
    """Publish a snapshot of the product tables once, then every database change.

    ``snapshot`` overrides the default tables with DataFrames keyed by source table name, e.g. from `read_jdbc`.
    ``changes_only`` skips the snapshot. Neither option has any effect once the feed is initialized.
    """

    name = "snapshot_and_change_feed"
    publishes = "feed"
    feed = Table(
        "ods_change_feed",
        "source_table string, row_id string, msg_id bigint, op string, ts_ms bigint, payload string",
    )

    def __init__(
        self,
        warehouse: Warehouse,
        snapshot_ms: int = INITIAL_SNAPSHOT_MS,
        changes_only: bool = False,
        snapshot: Mapping[str, DataFrame] | None = None,
    ) -> None:
        super().__init__(warehouse)
        self.snapshot_ms = snapshot_ms
        self.changes_only = changes_only
        self.snapshot = snapshot

    def prepare(self) -> None:
        if self.feed.batch_count():
            return
        initial_batch = self.feed.read()
        if not self.changes_only:
            tables = self.snapshot or {
                name: self.inputs.table(f"dim_{name}") for name in PRODUCT_TABLES
            }
            initial_batch = union_by_name(
                *(
                    build_snapshot_envelopes(tables[name], name, self.snapshot_ms)
                    for name in tables
                )
            )
        self.feed.write(initial_batch, 0)

    def source(self) -> DataFrame:
        return parse_changes(
            self.inputs.stream(CHANGE_TOPIC), fields=()
        ).withColumnRenamed("id", "row_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.feed.write(batch_df, batch_id + 1)


def snapshot_and_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the product tables followed by all database changes, one row per message."""
    return ChangeFeed.run_once(spark, data_dir)
