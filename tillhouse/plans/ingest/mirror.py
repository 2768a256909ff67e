"""A mirror of the source database, rebuilt from its CDC events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merging import latest, aggregate_by_key, top
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.changes import CHANGE_ORDER, live_rows, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs
from tillhouse.streaming.jobs import TableJob


class ChangeCompaction(TableJob):
    """Maintain the latest row per key, in one mirror table per source table."""

    name = "change_topic_compaction"
    publishes = "mirrors"
    mirrors = KeyedTable(
        "ods_mirror",
        "source_table string, row_id string, msg_id bigint, op string, ts_ms bigint, image string",
        split_by="source_table",
        key=("source_table", "row_id"),
        merge=partial(latest, order=CHANGE_ORDER),
        visible="op <> 'd'",
    )

    def source(self) -> DataFrame:
        return parse_changes(self.inputs.stream(CHANGE_TOPIC)).selectExpr(
            "source_table",
            "id AS row_id",
            "msg_id",
            "op",
            "ts_ms",
            "to_json(image) AS image",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mirrors.upsert(batch_df, batch_id)


def change_topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each source table and key as JSON."""
    return ChangeCompaction.run_once(spark, data_dir)


def table_count_and_preview(
    spark: SparkSession, data_dir: str, preview_rows: int = 10
) -> DataFrame:
    """Count the non-deleted rows of each source table and preview the first ``preview_rows`` in key order."""
    current_rows = live_rows(Inputs(spark, data_dir).topic(CHANGE_TOPIC))
    keys = materialize(current_rows.selectExpr("source_table", "id AS row_id", "ts_ms"))
    counts = aggregate_by_key(keys, ["source_table"], "count(*) AS row_ct")
    preview = top(keys, ["source_table"], ["row_id"], preview_rows).join(
        counts, "source_table"
    )
    return preview.selectExpr(
        "source_table", "rank_no AS pos", "row_id", "ts_ms", "row_ct"
    )
