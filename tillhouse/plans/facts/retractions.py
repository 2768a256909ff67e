"""Retractions for order lines superseded by a newer version within the retraction window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.timeline import add_window_columns, following
from tillhouse.plans.facts.order_lines import (
    AMOUNT_FIELDS,
    AMOUNTS_SCHEMA,
    LINE_AMOUNTS,
)
from tillhouse.session import materialize
from tillhouse.sinks.tables import Table
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.incremental import read_nearby_history
from tillhouse.streaming.jobs import TableJob

RETRACTION_WINDOW_MS = 10 * SECOND_MS


def mark_retracted(lines: DataFrame) -> DataFrame:
    """Add ``is_retracted``, true if the next row with the same ``id`` falls within the retraction window."""
    with_next = add_window_columns(
        lines, ["id"], CHANGE_ORDER, {"next_ms": following("ts_ms")}
    )
    is_retracted = f"(next_ms - ts_ms <= {RETRACTION_WINDOW_MS}) <=> true"
    return with_next.selectExpr("* EXCEPT (next_ms)", f"{is_retracted} AS is_retracted")


def build_retraction_stream(lines: DataFrame) -> DataFrame:
    """Emit every line with ``sign`` 1, plus a retraction (``sign`` -1, negated amounts) for each superseded line."""
    sign_expr = "explode(if(is_retracted, array(1, -1), array(1))) AS sign"
    signed_rows = mark_retracted(lines).selectExpr("* EXCEPT (is_retracted)", sign_expr)
    return signed_rows.withColumns(
        {name: F.expr(f"if(sign < 0, -{name}, {name})") for name in LINE_AMOUNTS}
    )


class OrderAmountRetractions(TableJob):
    """Publish order lines as an append-only signed stream in which retractions keep the sums correct."""

    name = "order_amount_retractions"
    publishes = "ledger"
    ledger = Table(
        "dwd_order_line_signed",
        f"""msg_id bigint, sign int, id string, order_id string, sku_id string, ts_ms bigint,
        {AMOUNTS_SCHEMA}, day date""",
        partition_by="day",
    )

    def source(self) -> DataFrame:
        return self.inputs.stream(CHANGE_TOPIC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = parse_changes(
            batch_df, ["order_detail"], ["order_id", "sku_id", *AMOUNT_FIELDS]
        )
        amount_exprs = [f"{expr} AS {name}" for name, expr in LINE_AMOUNTS.items()]
        lines = changes.filter("op <> 'd'").selectExpr(
            "id", "image.order_id", "image.sku_id", *amount_exprs, *CHANGE_ORDER, "day"
        )
        self.ledger.write(
            (
                self._additions(lines, batch_id)
                if batch_id
                else build_retraction_stream(lines)
            ),
            batch_id,
        )

    def _additions(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the signed rows to append for ``lines``, including retractions of previously published lines."""
        lines = materialize(lines)
        published = read_nearby_history(
            self.ledger, lines, batch_id, ["id"], RETRACTION_WINDOW_MS
        )
        recomputed = build_retraction_stream(
            union_by_name(published.filter("sign = 1").drop("sign"), lines)
        )
        return recomputed.join(
            published.select("msg_id", "sign"), ["msg_id", "sign"], "left_anti"
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("day")


def order_amount_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line changes as signed rows, with a retraction for each superseded line."""
    return OrderAmountRetractions.run_once(spark, data_dir)
