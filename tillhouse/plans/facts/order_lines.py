"""The order line fact table, which most trade metrics are built on.

An order, its lines and their promotions are written in one transaction, so their change events occur
within seconds of each other. Each line change that joins to its order is a *version* of that line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import SECOND_MS, field_day
from tillhouse.functions.fields import amount, line_amount, whole_number
from tillhouse.operators.merging import latest
from tillhouse.operators.time_joins import join_latest
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.incremental import IntervalJoin
from tillhouse.streaming.jobs import TableJob

TRANSACTION_WINDOW_MS = 10 * SECOND_MS

AMOUNT_FIELDS = (
    "sku_num",
    "order_price",
    "split_activity_amount",
    "split_coupon_amount",
    "split_total_amount",
)

# SQL expressions for the amount columns of an order_detail change.
LINE_AMOUNTS = {
    "split_original_amount": line_amount(
        whole_number("image.sku_num"), amount("image.order_price")
    ),
    "split_activity_amount": amount("image.split_activity_amount"),
    "split_coupon_amount": amount("image.split_coupon_amount"),
    "split_total_amount": amount("image.split_total_amount"),
}

AMOUNTS_SCHEMA = """split_original_amount decimal(33,4), split_activity_amount decimal(16,2),
    split_coupon_amount decimal(16,2), split_total_amount decimal(16,2)"""

# The order, buyer, SKU, province and promotion columns of a line.
PURCHASE_SCHEMA = """order_id string, user_id string, sku_id string, sku_name string, province_id string,
    activity_id string, activity_rule_id string, coupon_id string"""

_LINE_SCHEMA = f"""id string, {PURCHASE_SCHEMA}, date_id string, create_time string, sku_num bigint,
    {AMOUNTS_SCHEMA}, ts_ms bigint, msg_id bigint"""

# The string fields that each source table contributes to an order line.
_SOURCE_FIELDS = {
    "order_detail": ("sku_id", "sku_name", "create_time"),
    "order_info": ("user_id", "province_id"),
    "order_detail_activity": ("activity_id", "activity_rule_id"),
    "order_detail_coupon": ("coupon_id",),
}
_PROMOTION_TABLES = ("order_detail_activity", "order_detail_coupon")
_IS_DETAIL = "source_table = 'order_detail'"


def parse_order_line_changes(messages: DataFrame) -> DataFrame:
    """Parse changes from the order line source tables into a common schema.

    Detail rows have both the line's ``id`` and its ``order_id``; other rows have only their join key.
    """
    string_fields = [name for fields in _SOURCE_FIELDS.values() for name in fields]
    fields = ["order_id", "order_detail_id", *string_fields, *AMOUNT_FIELDS]
    changes = parse_changes(messages, list(_SOURCE_FIELDS), fields).filter("op <> 'd'")
    return changes.selectExpr(
        "source_table",
        f"CASE WHEN {_IS_DETAIL} THEN id WHEN source_table <> 'order_info' THEN image.order_detail_id END AS id",
        f"CASE WHEN {_IS_DETAIL} THEN image.order_id WHEN source_table = 'order_info' THEN id END AS order_id",
        *(f"image.{name}" for name in string_fields),
        f"if({_IS_DETAIL}, {field_day('image.create_time')}, NULL) AS date_id",
        f"{whole_number('image.sku_num')} AS sku_num",
        *(f"{expr} AS {name}" for name, expr in LINE_AMOUNTS.items()),
        *CHANGE_ORDER,
        "day",
    )


def build_line_versions(changes: DataFrame) -> DataFrame:
    """Join each detail change to the latest order, activity and coupon change in its transaction window.

    Details without a matching order are dropped. ``changes`` is read several times and should be materialized.
    """

    def split_by_table(join_key: str, *tables: str) -> dict[str, DataFrame]:
        columns = {
            table: (join_key, *CHANGE_ORDER, *_SOURCE_FIELDS[table]) for table in tables
        }
        return {
            table: changes.filter(f"source_table = '{table}'").selectExpr(
                *columns[table]
            )
            for table in tables
        }

    joined_fields = {
        name: table
        for table in ("order_info", *_PROMOTION_TABLES)
        for name in _SOURCE_FIELDS[table]
    }
    details = changes.filter(_IS_DETAIL).drop("source_table", *joined_fields)
    join_in_window = partial(
        join_latest,
        behind_ms=TRANSACTION_WINDOW_MS,
        ahead_ms=TRANSACTION_WINDOW_MS,
        keys_from=details,
    )
    with_orders = join_in_window(
        details, split_by_table("order_id", "order_info"), ["order_id"]
    )
    lines = join_in_window(
        with_orders.filter("order_info IS NOT NULL"),
        split_by_table("id", *_PROMOTION_TABLES),
        ["id"],
    )
    return lines.selectExpr(
        *details.columns, *(f"{table}.{name}" for name, table in joined_fields.items())
    )


class OrderLineFact(TableJob):
    """Upsert the latest version of every order line, and publish all versions for the window jobs.

    When a late-arriving order or promotion changes a version, it is republished with a higher ``revision``.
    """

    name = "order_detail_fact"
    publishes = "lines"
    parts = Table(
        "dwd_order_line_parts",
        f"source_table string, {_LINE_SCHEMA}, day date",
        partition_by="day",
    )
    versions = Table(
        "dwd_order_line_versions", f"{_LINE_SCHEMA}, revision bigint, day date"
    )
    lines = KeyedTable(
        "dwd_order_line",
        f"{_LINE_SCHEMA}, revision bigint, day date",
        partition_by="day",
        key=("id",),
        merge=partial(latest, order=[*CHANGE_ORDER, "revision"]),
    )

    def source(self) -> DataFrame:
        return parse_order_line_changes(self.inputs.stream(CHANGE_TOPIC))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self.parts.append(batch, batch_id)
        interval_join = IntervalJoin(
            _IS_DETAIL, ["order_id", "id"], TRANSACTION_WINDOW_MS
        )
        versions = build_line_versions(
            interval_join.rows_to_redo(self.parts, incoming, batch_id)
        )
        published = self.versions.append(
            versions.selectExpr("*", f"{batch_id}L AS revision"), batch_id
        )
        self.lines.upsert(published, batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("msg_id", "revision", "day")


def order_detail_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, with its buyer, province, promotions and amounts."""
    return OrderLineFact.run_once(spark, data_dir)
