"""Point-in-time (as-of) lookups on event time, so results do not depend on when they are run."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import amount
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import earliest
from tillhouse.operators.time_joins import join_latest
from tillhouse.plans.dimensions.users import build_user_versions
from tillhouse.plans.facts.line_outcomes import parse_successful_payments
from tillhouse.plans.facts.trade import TradeFacts
from tillhouse.session import materialize
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.dictionary import read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs


def payment_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful payment with its payment type name as of the payment time.

    Falls back to the dictionary snapshot before a code's first change event. Payments whose type did
    not exist at the time are dropped.
    """
    inputs = Inputs(spark, data_dir)
    messages = inputs.topic(CHANGE_TOPIC)
    versions = parse_changes(messages, ["base_dic"], ["dic_name"]).selectExpr(
        "image.dic_code AS payment_type_code", "image.dic_name", "op", *CHANGE_ORDER
    )
    snapshot = read_dictionary(inputs).selectExpr(
        "dic_code AS payment_type_code", "struct(dic_name) AS stored"
    )
    payments = join_latest(
        parse_successful_payments(messages),
        {"version": versions},
        ["payment_type_code"],
    )
    valid_payments = join_dimension(payments, snapshot, ["payment_type_code"]).filter(
        "if(version IS NULL, stored IS NOT NULL, version.op <> 'd')"
    )
    type_name = "if(version IS NULL, stored.dic_name, version.dic_name)"
    return valid_payments.selectExpr(
        "msg_id",
        "order_id",
        "payment_type_code",
        f"{type_name} AS payment_type_name",
        "ts_ms",
    )


def order_line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's price with the list price as of the order time."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.topic(CHANGE_TOPIC)
    changes = parse_changes(
        messages, ["order_detail"], ["sku_id", "order_price"]
    ).filter("op <> 'd'")
    details = changes.selectExpr(
        "id",
        "image.sku_id",
        f"{amount('image.order_price')} AS order_price",
        *CHANGE_ORDER,
    )
    versions = parse_changes(messages, ["sku_info"], ["price"]).selectExpr(
        "id AS sku_id",
        f"if(op = 'd', NULL, {amount('image.price')}) AS price",
        *CHANGE_ORDER,
    )
    snapshot = inputs.table("dim_sku_info").selectExpr(
        "id AS sku_id", f"{amount('price')} AS stored_price"
    )
    lines = earliest(details, ["id"], CHANGE_ORDER)
    priced_lines = join_latest(
        lines, {"version": versions}, ["sku_id"], keys_from=details
    )
    list_price = "if(version IS NULL, stored_price, version.price)"
    return join_dimension(priced_lines, snapshot, ["sku_id"]).selectExpr(
        "id",
        "sku_id",
        "ts_ms",
        "order_price",
        f"{list_price} AS list_price",
        "version.ts_ms AS version_ms",
        f"order_price - {list_price} AS price_gap",
    )


def order_line_buyer_as_of(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Return each order line with the buyer's user level as of the order time.

    ``user_level`` and ``version_ms`` (the version's start time) are null if the user did not exist at that time.
    """
    facts = facts or TradeFacts(Inputs(spark, data_dir))
    # valid_from_ms is unique per user, so it can replace msg_id as the tie-breaker.
    versions = materialize(
        build_user_versions(facts.inputs.topic(CHANGE_TOPIC))
    ).selectExpr(
        "user_id",
        "valid_from_ms AS ts_ms",
        "valid_from_ms AS msg_id",
        "valid_to_ms",
        "user_level",
    )
    columns = ("id", "user_id", "ts_ms", "split_total_amount")
    lines = join_latest(
        facts.order_lines().selectExpr(*columns, "msg_id"),
        {"version": versions},
        ["user_id"],
    )
    return lines.selectExpr(
        *columns,
        "if(version.valid_to_ms <= ts_ms, NULL, version.user_level) AS user_level",
        "if(version.valid_to_ms <= ts_ms, NULL, version.ts_ms) AS version_ms",
    )
