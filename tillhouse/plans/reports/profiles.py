"""Wide user profile table with one row per user, built from the app log and trade facts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import day_text
from tillhouse.functions.fields import total, whole_total
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.plans.dimensions.skus import denormalize_skus
from tillhouse.plans.facts.trade import SharedTradeFacts, TradeFacts
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.app_log import parse_logins
from tillhouse.sources.changes import live_rows
from tillhouse.sources.inputs import LOG_TOPIC, Inputs

PROFILES = SnapshotTable(
    "ads_user_profile",
    """user_id string, user_level string, login_day_ct bigint, last_login_date string, favor_ct bigint,
    cart_unit_ct bigint, order_ct bigint, order_amount decimal(38,2), first_order_ms bigint, last_order_ms bigint,
    top_category1_id string, paid_amount decimal(38,2), refunded_amount decimal(38,2), comment_ct bigint""",
)


def user_profile_wide(
    spark: SparkSession,
    data_dir: str,
    facts: TradeFacts | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return login, favourite, cart, order, payment, refund and comment metrics per current user.

    Sources are unioned and aggregated once to avoid join skew from high-volume users such as resellers.
    """
    facts = facts or SharedTradeFacts(Inputs(spark, data_dir))
    snapshot = live_rows(
        facts.messages,
        ["user_info", "favor_info"],
        ["user_id", "user_level", "is_cancel"],
    )
    lines = facts.order_lines()
    categories = (
        denormalize_skus(facts.inputs, "category3_id", "category2_id")
        .select("sku_id", "category1_id")
        .dropna()
    )
    enriched_lines = join_dimension(lines, categories, ["sku_id"], "inner")
    unioned = union_by_name(
        snapshot.filter("source_table = 'user_info'").selectExpr(
            "id AS user_id", "user_level", "true AS is_current"
        ),
        snapshot.filter("source_table = 'favor_info' AND is_cancel = '0'").selectExpr(
            "user_id", "1 AS favourite"
        ),
        parse_logins(facts.inputs.topic(LOG_TOPIC))
        .selectExpr("uid AS user_id", "day AS login_day")
        .distinct(),
        facts.cart_additions().select("user_id", "sku_num"),
        lines.select("user_id", "split_total_amount", "ts_ms"),
        lines.select("user_id", "order_id").distinct(),
        aggregate_by_key(
            enriched_lines,
            ["user_id", "category1_id"],
            f"{total('split_total_amount')} AS spent",
        ),
        facts.paid_lines().select("user_id", "split_payment_amount"),
        facts.paid_refunds().select("user_id", "refund_amount"),
        facts.comments().selectExpr("user_id", "1 AS comment"),
    )
    profiles = aggregate_by_key(
        unioned,
        ["user_id"],
        "max(is_current) AS is_current",
        "max(user_level) AS user_level",
        "count(login_day) AS login_day_ct",
        f"{day_text('max(login_day)')} AS last_login_date",
        "count(favourite) AS favor_ct",
        f"{whole_total('sku_num')} AS cart_unit_ct",
        "count(order_id) AS order_ct",
        f"{total('split_total_amount')} AS order_amount",
        "min(ts_ms) AS first_order_ms",
        "max(ts_ms) AS last_order_ms",
        "min_by(category1_id, struct(-spent, category1_id)) FILTER (WHERE spent IS NOT NULL) AS top_category1_id",
        f"{total('split_payment_amount')} AS paid_amount",
        f"{total('refund_amount')} AS refunded_amount",
        "count(comment) AS comment_ct",
    )
    return PROFILES.at(WarehouseLocation.or_scratch(spark, output)).replace(
        profiles.filter("is_current")
    )
