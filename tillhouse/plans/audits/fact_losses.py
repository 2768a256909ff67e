"""Audits for diagnosing records that the fact jobs silently drop or fail to enrich."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.operators.timeline import add_window_columns, following, previous
from tillhouse.plans.facts.order_lines import TRANSACTION_WINDOW_MS
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs

# Lookups used by the fact and window jobs, as (source table, field, dimension table).
FOREIGN_KEYS = (
    ("order_info", "province_id", "dim_base_province"),
    ("order_detail", "sku_id", "dim_sku_info"),
    ("payment_info", "payment_type", "dim_base_dic"),
    ("order_refund_info", "refund_type", "dim_base_dic"),
    ("order_refund_info", "refund_reason_type", "dim_base_dic"),
    ("refund_payment", "payment_type", "dim_base_dic"),
    ("comment_info", "appraise", "dim_base_dic"),
)


def lookup_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys missing from the dimension tables, with event counts and first and last timestamps."""
    inputs = Inputs(spark, data_dir)
    tables, fields, dimensions = (sorted(set(names)) for names in zip(*FOREIGN_KEYS))
    stack_args = ", ".join(
        f"'{field}', '{dimension}', if(source_table = '{table}', image.{field}, NULL)"
        for table, field, dimension in FOREIGN_KEYS
    )
    foreign_keys_df = parse_changes(
        inputs.topic(CHANGE_TOPIC), tables, fields
    ).selectExpr(
        "source_table",
        "ts_ms",
        f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (field_name, dimension, key_value)",
    )
    key_usage_df = aggregate_by_key(
        foreign_keys_df.filter("key_value IS NOT NULL"),
        ["dimension", "key_value", "source_table", "field_name"],
        "count(*) AS change_ct",
        "min(ts_ms) AS first_ts_ms",
        "max(ts_ms) AS last_ts_ms",
    )
    dimension_keys_df = union_by_name(
        *(_get_dimension_keys(inputs, dimension) for dimension in dimensions)
    )
    return join_dimension(
        key_usage_df, dimension_keys_df, ["dimension", "key_value"], "left_anti"
    )


def _get_dimension_keys(inputs: Inputs, dimension: str) -> DataFrame:
    dimension_df = inputs.table(dimension)
    return dimension_df.selectExpr(
        f"'{dimension}' AS dimension", f"{dimension_df.columns[0]} AS key_value"
    )


def unpaired_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines dropped from the fact table because no order event falls within the join window.

    ``gap_ms`` is the time to the order's nearest event, or null if the order was never seen.
    """
    messages_df = Inputs(spark, data_dir).topic(CHANGE_TOPIC)
    changes_df = parse_changes(
        messages_df, ["order_detail", "order_info"], ["order_id"]
    ).filter("op <> 'd'")
    is_order = "source_table = 'order_info'"
    events_df = changes_df.selectExpr(
        "id",
        f"if({is_order}, id, image.order_id) AS order_id",
        f"if({is_order}, ts_ms, NULL) AS order_ms",
        *CHANGE_ORDER,
    )
    window_exprs = {
        "earlier_ms": previous("order_ms"),
        "later_ms": following("order_ms"),
    }
    lines_df = aggregate_by_key(
        add_window_columns(events_df, ["order_id"], CHANGE_ORDER, window_exprs).filter(
            "order_ms IS NULL"
        ),
        ["id"],
        "max_by(order_id, struct(ts_ms, msg_id)) AS order_id",
        "max(ts_ms) AS ts_ms",
        "min(least(ts_ms - earlier_ms, later_ms - ts_ms)) AS gap_ms",
    )
    return lines_df.filter(f"gap_ms IS NULL OR gap_ms > {TRANSACTION_WINDOW_MS}")
