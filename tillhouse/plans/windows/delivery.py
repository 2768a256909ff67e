"""Throughput and delivery latency of the log and change topics, windowed by broker arrival time."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merging import union_by_name
from tillhouse.sources.app_log import IS_VALID_RECORD, parse_log
from tillhouse.sources.changes import IS_VALID_CHANGE, parse_envelopes
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC
from tillhouse.streaming.window_reports import WindowJob, create_window_report


def _select_delivery_metrics(
    messages: DataFrame, topic: str, is_valid_expr: str, event_ms_column: str
) -> DataFrame:
    return messages.selectExpr(
        f"'{topic}' AS topic",
        "arrival_ms",
        "1 AS message_ct",
        "coalesce(octet_length(payload), 0) AS byte_ct",
        f"if({is_valid_expr}, 1, 0) AS usable_ct",
        f"if({is_valid_expr}, arrival_ms - {event_ms_column}, NULL) AS max_delay_ms",
    )


class ArrivalTimeWindow(WindowJob):
    """Report total and valid message counts, bytes and maximum latency per topic and 10-second arrival window."""

    name = "arrival_time_window"
    report = create_window_report(
        "dws_delivery",
        seconds=10,
        groups=["topic"],
        sums=dict.fromkeys(("message_ct", "byte_ct", "usable_ct"), "bigint"),
        maxima={"max_delay_ms": "bigint"},
    )

    def source(self) -> DataFrame:
        log = parse_log(self.inputs.stream(LOG_TOPIC))
        changes = parse_envelopes(self.inputs.stream(CHANGE_TOPIC), fields=())
        return union_by_name(
            _select_delivery_metrics(log, LOG_TOPIC, IS_VALID_RECORD, "ts"),
            _select_delivery_metrics(changes, CHANGE_TOPIC, IS_VALID_CHANGE, "ts_ms"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.report.add(batch, batch_id, "arrival_ms")

    def present(self, df: DataFrame) -> DataFrame:
        return super().present(df).selectExpr("topic", "* EXCEPT (topic)")


def arrival_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput and delivery latency per topic and 10-second arrival window."""
    return ArrivalTimeWindow.run_once(spark, data_dir)
