"""Sales reports on the trade facts. Pass ``facts`` to read them from a running warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.clock import to_local_date, day_text
from tillhouse.functions.fields import total, whole_total
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key, top
from tillhouse.plans.dimensions.skus import denormalize_skus
from tillhouse.plans.facts.trade import SharedTradeFacts, TradeFacts
from tillhouse.plans.windows.orders import with_province_name
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.statuses import RATING_GOOD

_ORDER_COUNT = "count(DISTINCT order_id)"
_BUYER_COUNT = "count(DISTINCT user_id) AS buyer_ct"
_ORDER_AMOUNT = f"{total('split_total_amount')} AS order_amount"
_CATEGORY_LEVELS = ("category1_id", "category2_id", "category3_id")


def _cur_date() -> str:
    return f"{day_text(to_local_date('ts_ms'))} AS cur_date"


def daily_trade_summary(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Aggregate orders, cancellations, payments and refunds, each by its own event date."""
    facts = facts or SharedTradeFacts(Inputs(spark, data_dir))

    def aggregate_daily(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return aggregate_by_key(df, [_cur_date()], *agg_exprs)

    daily = union_by_name(
        aggregate_daily(
            facts.order_lines(),
            f"{_ORDER_COUNT} AS order_ct",
            _BUYER_COUNT,
            _ORDER_AMOUNT,
        ),
        aggregate_daily(
            facts.cancelled_lines(),
            f"{_ORDER_COUNT} AS cancel_ct",
            "sum(split_total_amount) AS cancel_amount",
        ),
        aggregate_daily(
            facts.paid_lines(),
            f"{_ORDER_COUNT} AS paid_ct",
            "sum(split_payment_amount) AS paid_amount",
        ),
        aggregate_daily(
            facts.refund_requests(), f"{_ORDER_COUNT} AS refund_request_ct"
        ),
        aggregate_daily(
            facts.paid_refunds(),
            f"{_ORDER_COUNT} AS refunded_ct",
            "sum(refund_amount) AS refunded_amount",
        ),
    )
    sum_exprs = [
        f"{(whole_total if name.endswith('_ct') else total)(name)} AS {name}"
        for name in daily.columns[1:]
    ]
    return aggregate_by_key(daily, ["cur_date"], *sum_exprs).selectExpr(
        "*", "paid_amount - refunded_amount AS net_amount"
    )


def category_sales_rollup(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Roll up daily sales to each category level and a grand total, with exact order and buyer counts.

    ``depth`` distinguishes subtotal rows from groups with a null category.
    """
    facts = facts or TradeFacts(Inputs(spark, data_dir))
    categories = denormalize_skus(facts.inputs, "category3_id", "category2_id").select(
        "sku_id", *_CATEGORY_LEVELS
    )
    lines = join_dimension(
        facts.order_lines().selectExpr("*", _cur_date()), categories, ["sku_id"]
    )
    grouping_sets = [
        ["cur_date", *_CATEGORY_LEVELS[:depth]]
        for depth in range(len(_CATEGORY_LEVELS) + 1)
    ]
    agg_exprs = [
        f"{len(_CATEGORY_LEVELS)} - bit_count(grouping_id()) AS depth",
        "count(*) AS line_ct",
        f"{_ORDER_COUNT} AS order_ct",
        _BUYER_COUNT,
        _ORDER_AMOUNT,
    ]
    rolled_up = lines.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *map(expr, agg_exprs)
    )
    return rolled_up.selectExpr("cur_date", "depth", "* EXCEPT (cur_date, depth)")


def top_skus_per_category(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None, count: int = 10
) -> DataFrame:
    """Return the top ``count`` SKUs by order amount per day and top-level category."""
    facts = facts or TradeFacts(Inputs(spark, data_dir))
    lines = facts.order_lines().filter("sku_id IS NOT NULL")
    sales = aggregate_by_key(
        lines,
        [_cur_date(), "sku_id"],
        f"{whole_total('sku_num')} AS unit_ct",
        _ORDER_AMOUNT,
    )
    enriched_sales = join_dimension(
        sales,
        denormalize_skus(facts.inputs, "category3_id", "category2_id"),
        ["sku_id"],
    )
    return top(
        enriched_sales,
        ["cur_date", "category1_id"],
        ["order_amount DESC", "sku_id"],
        count,
    ).select(
        "cur_date",
        "category1_id",
        "rank_no",
        "sku_id",
        "sku_name",
        "unit_ct",
        "order_amount",
    )


def province_daily_ranking(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Rank provinces by daily sales, with their share of the daily total and rolling seven-day sales."""
    facts = facts or TradeFacts(Inputs(spark, data_dir))
    sales = aggregate_by_key(
        facts.order_lines(),
        ["day", "province_id"],
        f"{_ORDER_COUNT} AS order_ct",
        _ORDER_AMOUNT,
    )
    daily_total_expr = "CAST(sum(order_amount) OVER (PARTITION BY day) AS double)"
    window_7d = "PARTITION BY province_id ORDER BY unix_date(day) RANGE 6 PRECEDING"
    return with_province_name(sales, facts.inputs).selectExpr(
        f"{day_text('day')} AS cur_date",
        "province_id",
        "province_name",
        "order_ct",
        "order_amount",
        "rank() OVER (PARTITION BY day ORDER BY order_amount DESC) AS rank_no",
        f"try_divide(order_amount, {daily_total_expr}) AS day_share",
        f"sum(order_amount) OVER ({window_7d}) AS amount_7d",
    )


def trademark_scorecard(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Aggregate sales, repeat buyers, refund requests and ratings per trademark."""
    facts = facts or SharedTradeFacts(Inputs(spark, data_dir))
    events = union_by_name(
        facts.order_lines().select(
            "sku_id", "user_id", "order_id", "split_total_amount"
        ),
        facts.refund_requests().selectExpr(
            "sku_id", "id AS request_id", "refund_amount"
        ),
        facts.comments().select("sku_id", "appraise"),
    )
    trademark_cols = ["trademark_id", "trademark_name"]
    buyer_metrics = aggregate_by_key(
        join_dimension(
            events, denormalize_skus(facts.inputs, "trademark_id"), ["sku_id"]
        ),
        [*trademark_cols, "user_id"],
        "sum(split_total_amount) AS split_total_amount",
        "min(order_id) < max(order_id) AS ordered_again",
        "count(request_id) AS refund_ct",
        "sum(refund_amount) AS refund_amount",
        "count(appraise) AS comment_ct",
        f"count_if(appraise = '{RATING_GOOD}') AS good_ct",
    )
    return aggregate_by_key(
        buyer_metrics,
        trademark_cols,
        _ORDER_AMOUNT,
        "count(user_id) AS buyer_ct",
        "count_if(user_id IS NOT NULL AND ordered_again) AS repeat_buyer_ct",
        "sum(refund_ct) AS refund_ct",
        f"{total('refund_amount')} AS refund_amount",
        "sum(comment_ct) AS comment_ct",
        "try_divide(sum(good_ct), sum(comment_ct)) AS good_rate",
    )


def promotion_subsidy(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Compute each activity's and coupon's total discount and its ratio to the associated pre-discount sales."""
    facts = facts or TradeFacts(Inputs(spark, data_dir))
    line_discounts = facts.order_lines().selectExpr(
        "order_id",
        "split_original_amount",
        """stack(2, 'activity', activity_id, split_activity_amount, 'coupon', coupon_id, split_coupon_amount)
        AS (kind, promotion_id, discount)""",
    )
    promotions = aggregate_by_key(
        line_discounts.filter("promotion_id IS NOT NULL"),
        ["kind", "promotion_id"],
        "count(*) AS line_ct",
        f"{_ORDER_COUNT} AS order_ct",
        f"{total('split_original_amount', scale=4)} AS original_amount",
        f"{total('discount')} AS reduce_amount",
    )
    return promotions.selectExpr(
        "*", "try_divide(reduce_amount, double(original_amount)) AS subsidy_rate"
    )
