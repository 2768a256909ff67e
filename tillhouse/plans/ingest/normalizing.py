"""Normalization of timestamps, row keys and payment receipts to the warehouse's storage formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import (
    lenient_time_field,
    format_local_datetime,
    compact_day,
    to_local_date,
    day_start_millis,
    day_text,
)
from tillhouse.functions.hexadecimal import (
    split_hex_words,
    shift_decimal_point,
    word_to_decimal,
)
from tillhouse.functions.keys import RowKeySpec
from tillhouse.sources.changes import live_rows, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs

_LINE_KEY_FIELDS = ("sku_id", "order_id", "id")

ORDER_LINE_KEYS = {
    "plain_key": RowKeySpec(_LINE_KEY_FIELDS, separator="_"),
    "spread_key": RowKeySpec(_LINE_KEY_FIELDS, hashed_fields=("sku_id",)),
    "hashed_key": RowKeySpec(_LINE_KEY_FIELDS, separator="_", hash_whole=True),
}


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each change's event time from ``operate_time``, falling back to ``create_time``, then ``ts_ms``."""
    messages = Inputs(spark, data_dir).topic(CHANGE_TOPIC)
    candidates = parse_changes(
        messages, fields=["operate_time", "create_time"]
    ).selectExpr(
        "msg_id",
        "ts_ms",
        f"{lenient_time_field('image.operate_time')} AS operated_ms",
        f"{lenient_time_field('image.create_time')} AS created_ms",
    )
    event_times = candidates.selectExpr(
        "msg_id",
        """CASE
            WHEN operated_ms IS NOT NULL THEN 'operate_time'
            WHEN created_ms IS NOT NULL THEN 'create_time'
            ELSE 'ts_ms'
        END AS taken_from""",
        "coalesce(operated_ms, created_ms, ts_ms) AS event_ms",
    )
    day_expr = to_local_date("event_ms")
    return event_times.selectExpr(
        "*",
        f"{format_local_datetime('event_ms')} AS event_time",
        f"{day_text(day_expr)} AS date_id",
        f"{compact_day(day_expr)} AS ds",
        f"{day_start_millis(day_expr)} AS day_start_ms",
    )


def order_line_row_keys(
    spark: SparkSession, data_dir: str, keys: Mapping[str, RowKeySpec] = ORDER_LINE_KEYS
) -> DataFrame:
    """Build composite row keys for every non-deleted order line, one column per key spec."""
    fields = sorted({field for spec in keys.values() for field in spec.fields} - {"id"})
    lines = live_rows(
        Inputs(spark, data_dir).topic(CHANGE_TOPIC), ["order_detail"], fields
    )
    return lines.selectExpr(
        "id", *(f"{spec.expression()} AS {name}" for name, spec in keys.items())
    )


def hex_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payment receipt's hex words to exact decimal values, in both base units and whole units."""
    payments = live_rows(
        Inputs(spark, data_dir).topic(CHANGE_TOPIC),
        ["payment_info"],
        ["callback_content"],
    )
    hex_words = payments.selectExpr(
        "id", f"posexplode({split_hex_words('callback_content')}) AS (place, word)"
    )
    decoded = hex_words.selectExpr(
        "id AS payment_id",
        "place + 1 AS pos",
        "word",
        f"{word_to_decimal('word')} AS units",
    )
    return decoded.selectExpr("*", f"{shift_decimal_point('units')} AS scaled")
