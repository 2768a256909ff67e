"""Last-touch attribution of orders to sessions and searches."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import HOUR_MS
from tillhouse.functions.fields import total
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.time_joins import join_latest
from tillhouse.operators.timeline import add_window_columns, max_before, previous
from tillhouse.plans.facts.trade import TradeFacts
from tillhouse.session import materialize
from tillhouse.sources.app_log import IS_SESSION_START, RECORD_ORDER, parse_page_views
from tillhouse.sources.inputs import LOG_TOPIC, Inputs


def parse_touchpoints(messages: DataFrame) -> DataFrame:
    """Return identified users' page views with their session (``visit``) and search ``phrase``, if any."""
    views = parse_page_views(
        messages,
        common=["uid", "ch"],
        page=["page_id", "last_page_id", "item", "item_type"],
    )
    session_struct = "struct(msg_id AS session_id, ch, page_id AS entry_page)"
    events = views.selectExpr(
        "mid",
        *RECORD_ORDER,
        "uid",
        "if(item_type = 'keyword' AND last_page_id IN ('search', 'home'), item, NULL) AS phrase",
        f"if({IS_SESSION_START}, {session_struct}, NULL) AS opening",
        # A device's first view always starts a session. Negate the sort keys so that max selects it.
        f"struct(-ts AS age, -msg_id AS seniority, {session_struct} AS visit) AS ranked",
    )
    windowed = add_window_columns(
        events,
        ["mid"],
        RECORD_ORDER,
        {"opened": previous("opening"), "oldest": max_before("ranked")},
    )
    session_expr = "coalesce(opening, opened, oldest.visit, ranked.visit) AS visit"
    return windowed.filter("uid <> ''").selectExpr(
        "uid AS user_id", "ts AS ts_ms", "msg_id", "phrase", session_expr
    )


def order_traffic_attribution(
    spark: SparkSession,
    data_dir: str,
    facts: TradeFacts | None = None,
    lookback_hours: int = 24,
) -> DataFrame:
    """Attribute each order to the session of its buyer's last prior page view and their last search, across devices."""
    facts = facts or TradeFacts(Inputs(spark, data_dir))
    orders = aggregate_by_key(
        facts.order_lines(),
        ["order_id"],
        "min_by(user_id, struct(ts_ms, id)) AS user_id",
        "min(ts_ms) AS ts_ms",
        f"{total('split_total_amount')} AS order_amount",
        "min(msg_id) AS msg_id",
    )
    views = materialize(parse_touchpoints(facts.inputs.topic(LOG_TOPIC)))
    touchpoints = {
        "touch": views.drop("phrase"),
        "search": views.filter("phrase IS NOT NULL").drop("visit"),
    }
    attributed = join_latest(
        orders,
        touchpoints,
        ["user_id"],
        lookback_hours * HOUR_MS,
        keys_from=facts.order_lines(),
    )
    return attributed.selectExpr(
        "order_id",
        "user_id",
        "ts_ms",
        "order_amount",
        "touch.visit.*",
        "touch.ts_ms AS touch_ts",
        "search.phrase",
    )
