"""Sessionization of page views by device, and session-based traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_local_date, day_text
from tillhouse.functions.fields import whole_number, whole_total
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.timeline import (
    add_window_columns,
    following,
    max_before,
    previous,
    sum_before,
)
from tillhouse.sources.app_log import IS_SESSION_START, RECORD_ORDER, parse_page_views
from tillhouse.sources.inputs import LOG_TOPIC, Inputs


def sessionize(messages: DataFrame) -> DataFrame:
    """Return one row per session. A session starts at a device's first view or any view with no ``last_page_id``."""
    views = parse_page_views(
        messages, common=["uid", "ch"], page=["page_id", "last_page_id", "during_time"]
    )
    events = views.selectExpr(
        "mid",
        *RECORD_ORDER,
        "uid",
        "ch",
        "page_id",
        f"{whole_number('during_time')} AS dwell_ms",
        f"if({IS_SESSION_START}, 1, 0) AS opens",
    )
    sort_key = "struct(ts, msg_id)"
    sessions = aggregate_by_key(
        add_window_columns(
            events, ["mid"], RECORD_ORDER, {"opened": sum_before("opens")}
        ),
        ["mid", "opened + opens AS visit_no"],
        f"min_by(msg_id, {sort_key}) AS session_id",
        f"min_by(uid, {sort_key}) FILTER (WHERE uid <> '') AS uid",
        f"min_by(ch, {sort_key}) AS ch",
        "min(ts) AS start_ts",
        "max(ts) AS end_ts",
        f"min_by(page_id, {sort_key}) AS entry_page",
        f"max_by(page_id, {sort_key}) AS exit_page",
        "count(*) AS page_ct",
        f"{whole_total('dwell_ms')} AS dur_sum",
    )
    return sessions.selectExpr("session_id", "* EXCEPT (session_id, visit_no)")


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its device, user, channel, timestamps, entry and exit pages, page count and duration."""
    return sessionize(Inputs(spark, data_dir).topic(LOG_TOPIC))


def channel_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitors, sessions, average page depth and duration, and bounce rate by channel and session start day."""
    return aggregate_by_key(
        visit_sessions(spark, data_dir),
        [f"{day_text(to_local_date('start_ts'))} AS cur_date", "ch"],
        "count(DISTINCT mid) AS uv_ct",
        "count(*) AS sv_ct",
        "avg(page_ct) AS avg_page_ct",
        "avg(dur_sum) AS avg_dur_ms",
        "avg(if(page_ct = 1, 1, 0)) AS bounce_rate",
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions at each session step; ``to_page`` is null for session exits."""
    views = parse_page_views(
        Inputs(spark, data_dir).topic(LOG_TOPIC), page=["page_id", "last_page_id"]
    )
    pages = views.selectExpr(
        "mid",
        *RECORD_ORDER,
        "coalesce(page_id, '(unknown)') AS from_page",
        f"{IS_SESSION_START} AS opens",
    )
    windowed = add_window_columns(
        pages,
        ["mid"],
        RECORD_ORDER,
        {
            "view_no": sum_before("1"),
            "next_view": following("struct(from_page, opens)"),
        },
        {"opened_at": max_before("if(opens, view_no, NULL)")},
    )
    group_keys = [
        "CAST(if(opens, 1, view_no - coalesce(opened_at, 0) + 1) AS int) AS step_no",
        "from_page",
        "if(next_view.opens, NULL, next_view.from_page) AS to_page",
    ]
    return aggregate_by_key(windowed, group_keys, "count(*) AS path_ct").selectExpr(
        "*",
        "path_ct / sum(path_ct) OVER (PARTITION BY step_no, from_page) AS path_share",
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate per page and display slot. A click means the device's next view is the SKU's page."""
    views = parse_page_views(
        Inputs(spark, data_dir).topic(LOG_TOPIC),
        page=["page_id", "item"],
        displays=["item", "item_type", "pos_id"],
    ).selectExpr(
        "mid",
        *RECORD_ORDER,
        "page_id",
        "if(page_id = 'good_detail', item, NULL) AS opened_sku",
        "filter(displays, shown -> shown.item_type = 'sku_id' AND shown.item IS NOT NULL) AS impressions",
    )
    # Only the first view at each timestamp can be the next view, so duplicates of the current view are skipped.
    windowed = add_window_columns(
        views,
        ["mid"],
        RECORD_ORDER,
        {"previous_ts": previous("ts")},
        {"follower": following("if(ts > previous_ts, struct(opened_sku), NULL)")},
    )
    slot_counts = aggregate_by_key(
        windowed.selectExpr("page_id", "follower.opened_sku", "inline(impressions)"),
        ["page_id", f"{whole_number('pos_id')} AS pos_id"],
        "count(*) AS display_ct",
        "count_if(item = opened_sku) AS click_ct",
    )
    return slot_counts.selectExpr("*", "click_ct / display_ct AS click_rate")
