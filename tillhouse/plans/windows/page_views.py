"""Page traffic per 10-second window: views by audience segment and daily unique visitors to key pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import whole_number
from tillhouse.operators.merging import combine, earliest, union_by_name
from tillhouse.plans.facts.log_split import VIEW_FIELDS, LogSplit, with_view_fields
from tillhouse.plans.facts.new_visitors import (
    IS_REPORTED_NEW,
    NewVisitorFlagRepair,
    define_first_record_state,
)
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.app_log import (
    IS_SESSION_START,
    RECORD_ORDER,
    parse_page_views,
    parse_records,
)
from tillhouse.sources.inputs import LOG_TOPIC
from tillhouse.sources.payloads import prefilter_payloads
from tillhouse.streaming.incremental import build_signed_changelog, upsert_and_compare
from tillhouse.streaming.window_reports import WindowJob, create_window_report

_AUDIENCE_FIELDS = VIEW_FIELDS["common"]
_VIEW_SCHEMA = "mid string, ts bigint, msg_id bigint, vc string, ch string, ar string"
_PAGE_FIELDS = VIEW_FIELDS["page"]
_VIEW_COLUMNS = (
    "mid",
    "day",
    *RECORD_ORDER,
    *_AUDIENCE_FIELDS,
    f"{IS_SESSION_START} AS opens_visit",
    f"{whole_number('during_time')} AS dwell_ms",
)


class PageViewWindowJob(WindowJob):
    """Aggregate unique visitors, sessions, views and dwell time by version, channel, area and new-visitor flag.

    A visitor is counted in the window of the device's first view of the day. If an earlier view
    arrives late, the count is reassigned to that view.
    """

    first_views = KeyedTable(
        "dws_page_view_first_views",
        f"{_VIEW_SCHEMA}, is_new string, flag_revision bigint, day date",
        partition_by="day",
        key=("day", "mid"),
        merge=partial(earliest, order=[*RECORD_ORDER, "-flag_revision"]),
    )
    report = create_window_report(
        "dws_page_view",
        seconds=10,
        groups=(*_AUDIENCE_FIELDS, "is_new"),
        sums=dict.fromkeys(("uv_ct", "sv_ct", "pv_ct", "dur_sum"), "bigint"),
        visible="pv_ct > 0",
    )

    def count(self, views: DataFrame, batch_id: int) -> None:
        """Add ``views`` to the report, retracting ``is_correction`` rows from the opposite ``is_new`` group."""
        group_columns = ("ts", *self.report.groups)
        traffic_deltas = views.selectExpr(
            "*", "explode(if(is_correction, array(1, -1), array(1))) AS sign"
        ).selectExpr(
            "ts",
            *_AUDIENCE_FIELDS,
            "if(sign > 0, is_new, if(is_new = '1', '0', '1')) AS is_new",
            "0 AS uv_ct",
            "if(opens_visit, sign, 0) AS sv_ct",
            "sign AS pv_ct",
            "coalesce(try_multiply(sign, dwell_ms), 0) AS dur_sum",
        )
        visitor_changelog = build_signed_changelog(
            *upsert_and_compare(self.first_views, views, batch_id)
        )
        self.report.add(
            union_by_name(
                traffic_deltas,
                visitor_changelog.selectExpr(*group_columns, "sign AS uv_ct"),
            ),
            batch_id,
            "ts",
        )


class PageViewWindow(PageViewWindowJob):
    """Count page views directly from the log topic, repairing the new-visitor flag in the same job."""

    name = "page_view_window_from_topic"
    first_records = define_first_record_state("dws_page_view_first_records")
    claims = Table(
        "dws_page_view_claims",
        f"{_VIEW_SCHEMA}, sent_is_new string, opens_visit boolean, dwell_ms bigint, day date",
        partition_by="day",
    )

    def source(self) -> DataFrame:
        records = parse_records(
            self.inputs.stream(LOG_TOPIC),
            common=[*_AUDIENCE_FIELDS, "is_new"],
            page=_PAGE_FIELDS,
        )
        return records.selectExpr(*_VIEW_COLUMNS, "is_new AS sent_is_new", "is_launch")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = materialize(batch)
        views = records.filter("NOT is_launch")
        with self.first_records.updating(records, batch_id) as first_records:
            self.claims.write(views.filter(IS_REPORTED_NEW), batch_id)
            flag_repair = NewVisitorFlagRepair(*first_records, batch_id)
            repaired_views = union_by_name(
                flag_repair.repaired(views), flag_repair.corrections(self.claims)
            )
            self.count(
                repaired_views.selectExpr("*", f"{batch_id}L AS flag_revision"),
                batch_id,
            )


class LayeredPageViewWindow(PageViewWindowJob):
    """Count page views from the page output of `LogSplit`, where new-visitor flags are already repaired."""

    name = "page_view_window"

    def upstream(self) -> list[LogSplit]:
        return [LogSplit(self.house)]

    def source(self) -> DataFrame:
        views = with_view_fields(LogSplit(self.house).outputs.stream("page"))
        return views.selectExpr(
            *_VIEW_COLUMNS, "is_new", "is_correction", "revision AS flag_revision"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.count(materialize(batch), batch_id)


class HomeDetailWindow(WindowJob):
    """Count devices viewing the home page or a product detail page for the first time that day."""

    name = "home_detail_uv_window"
    first_views = KeyedTable(
        "dws_home_detail_first_views",
        "mid string, page_id string, ts bigint, day date",
        partition_by="day",
        key=("day", "mid", "page_id"),
        merge=partial(combine, using={"ts": "min"}),
    )
    report = create_window_report(
        "dws_home_detail_uv",
        seconds=10,
        sums={"home_uv_ct": "bigint", "good_detail_uv_ct": "bigint"},
        visible="home_uv_ct + good_detail_uv_ct > 0",
    )

    def source(self) -> DataFrame:
        messages = prefilter_payloads(
            self.inputs.stream(LOG_TOPIC), ["home", "good_detail"]
        )
        return parse_page_views(messages, page=["page_id"]).filter(
            "page_id IN ('home', 'good_detail')"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        visitor_deltas = build_signed_changelog(
            *upsert_and_compare(self.first_views, batch, batch_id)
        ).selectExpr(
            "ts",
            "if(page_id = 'home', sign, 0) AS home_uv_ct",
            "if(page_id = 'good_detail', sign, 0) AS good_detail_uv_ct",
        )
        self.report.add(visitor_deltas, batch_id, "ts")


def page_view_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique visitors, sessions, page views and dwell time per 10-second window and audience segment."""
    return PageViewWindow.run_once(spark, data_dir)


def home_detail_uv_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and product detail page visitor counts per 10-second window, deduplicated by day."""
    return HomeDetailWindow.run_once(spark, data_dir)
