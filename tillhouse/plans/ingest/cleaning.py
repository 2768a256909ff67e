"""Change topic cleaning: quarantine invalid messages and deduplicate redeliveries."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merging import earliest
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.changes import REJECTION_REASON, parse_changes, parse_envelopes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.incremental import upsert_superseding_rows
from tillhouse.streaming.jobs import FileSinkJob, TableJob, Warehouse


class ChangeQuarantine(FileSinkJob):
    """Write usable changes to ``output=clean`` and the rest, with a reason, to ``output=quarantine``."""

    name = "change_quarantine"
    folder_name = "ods_checked_changes"
    schema = (
        "msg_id bigint, arrival_ms bigint, reason string, payload string, output string"
    )
    partition_by = ("output",)

    def rows(self) -> DataFrame:
        envelopes = parse_envelopes(self.inputs.stream(CHANGE_TOPIC), fields=())
        with_reason = envelopes.selectExpr(
            "msg_id", "arrival_ms", f"{REJECTION_REASON} AS reason", "payload"
        )
        return with_reason.selectExpr(
            "*", "if(reason IS NULL, 'clean', 'quarantine') AS output"
        )

    def clean(self) -> DataFrame:
        """Return the valid changes as topic messages."""
        return (
            super()
            .result()
            .filter("output = 'clean'")
            .select("msg_id", "arrival_ms", "payload")
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter("output = 'quarantine'")
            .select("msg_id", "reason", "payload")
        )


class RedeliveryDedup(TableJob):
    """Deduplicate changes by payload, keeping the first regardless of how late its duplicates arrive.

    Duplicates share an event time, so each message is compared only with the digests in its day partition.
    """

    name = "change_redelivery_dedup"
    publishes = "kept"
    public_key = ("msg_id",)
    kept = KeyedTable(
        "ods_distinct_changes",
        """msg_id bigint, arrival_ms bigint, source_table string, row_id string, op string, ts_ms bigint,
        payload string, digest binary, revision bigint, day date""",
        partition_by="day",
        key=("day", "digest"),
        merge=partial(earliest, order=["msg_id", "revision"]),
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.kept = replace(
            self.kept,
            merge=partial(earliest, order=[*self.inputs.arrival_order, "revision"]),
        )

    def source(self) -> DataFrame:
        return parse_changes(self.inputs.stream(CHANGE_TOPIC), fields=()).selectExpr(
            "msg_id",
            "arrival_ms",
            "source_table",
            "id AS row_id",
            "op",
            "ts_ms",
            "payload",
            "unhex(sha2(payload, 256)) AS digest",
            "day",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_superseding_rows(self.kept, batch_df, batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.select(
            "msg_id", "arrival_ms", "source_table", "row_id", "op", "ts_ms"
        )


def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages from the change topic with their rejection reasons."""
    return ChangeQuarantine.run_once(spark, data_dir)


def change_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database changes without the duplicates caused by at-least-once delivery."""
    return RedeliveryDedup.run_once(spark, data_dir)
