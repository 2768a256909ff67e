"""Page view counts with bounded state: each window is emitted once, after the watermark passes it."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import SECOND_MS
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.sinks.tables import Table
from tillhouse.sources.app_log import parse_page_views
from tillhouse.sources.inputs import LOG_TOPIC
from tillhouse.streaming.jobs import FileSinkJob, Warehouse
from tillhouse.streaming.window_reports import build_window_columns

_WATERMARK_SENTINELS = Table("dws_page_count_end_marks", "ts bigint")
_SENTINEL_TS_MS = 2 * 10**13


class WatermarkedPageCounts(FileSinkJob):
    """Count views per window and page. A view more than ``delay_seconds`` late may be dropped."""

    name = "page_count_closing_windows"
    folder_name = "dws_page_count"
    schema = "stt string, edt string, cur_date string, page_id string, pv_ct bigint"

    def __init__(
        self, warehouse: Warehouse, delay_seconds: int = 5, window_seconds: int = 10
    ) -> None:
        super().__init__(warehouse)
        self.delay_seconds = delay_seconds
        self.window_seconds = window_seconds
        self.end_marks = _WATERMARK_SENTINELS.at(warehouse.output)

    def end_input(self) -> None:
        """Write an end-of-input sentinel so that the next micro-batch is the last and open windows are flushed.

        The sentinel advances the watermark past all possible records. This is irreversible.
        """
        self.end_marks.write(
            self.house.spark.sql(f"SELECT {_SENTINEL_TS_MS}L AS ts"), 0
        )

    def run_to_end(self) -> None:
        """Process all of a bounded input before flushing the remaining windows."""
        self.house.run(self)
        self.end_input()
        self.house.run(self)

    def rows(self) -> DataFrame:
        views = parse_page_views(self.inputs.stream(LOG_TOPIC), page=["page_id"])
        events = union_by_name(views.select("ts", "page_id"), self.end_marks.stream())
        timestamped_events = events.selectExpr(
            "timestamp_millis(ts) AS event_time", "page_id"
        )
        counts = aggregate_by_key(
            timestamped_events.withWatermark(
                "event_time", f"{self.delay_seconds} seconds"
            ),
            [f"window(event_time, '{self.window_seconds} seconds')", "page_id"],
            "count(*) AS pv_ct",
        )
        window_columns = build_window_columns(
            "unix_millis(window.start)", self.window_seconds * SECOND_MS
        )
        return counts.selectExpr(*window_columns, "page_id", "pv_ct")


def page_count_closing_windows(
    spark: SparkSession, data_dir: str, delay_seconds: int = 5
) -> DataFrame:
    """Return view counts per 10-second window and page. Each window is emitted once and never updated."""
    job = WatermarkedPageCounts(Warehouse.scratch(spark, data_dir), delay_seconds)
    job.run_to_end()
    return job.result()
