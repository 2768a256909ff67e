"""Order line outcome facts: cancellations of unpaid orders and successful payments."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import MINUTE_MS, SECOND_MS, field_day
from tillhouse.operators.merging import latest, union_by_name
from tillhouse.operators.time_joins import join_latest
from tillhouse.plans.facts.order_lines import (
    AMOUNTS_SCHEMA,
    PURCHASE_SCHEMA,
    OrderLineFact,
)
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.changes import CHANGE_ORDER, is_transition_to, parse_changes
from tillhouse.sources.dictionary import lookup_code_name, read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.sources.payloads import prefilter_payloads
from tillhouse.sources.statuses import ORDER_CANCELLED, ORDER_UNPAID, PAYMENT_SUCCEEDED
from tillhouse.streaming.incremental import IntervalJoin
from tillhouse.streaming.jobs import TableJob

PAYMENT_WINDOW_MS = 30 * MINUTE_MS
CLOCK_SKEW_MS = 5 * SECOND_MS
SETTLEMENT_WINDOW_MS = PAYMENT_WINDOW_MS + CLOCK_SKEW_MS

_EVENT_SCHEMA = "order_id string, ts_ms bigint, msg_id bigint"


def parse_cancellations(messages: DataFrame) -> DataFrame:
    """Parse the updates that change an order's status from unpaid to cancelled."""
    changes = parse_changes(
        prefilter_payloads(messages, [ORDER_CANCELLED]),
        ["order_info"],
        ["order_status", "operate_time"],
    )
    cancellations = changes.filter(
        f"{is_transition_to('order_status', ORDER_CANCELLED)} AND before.order_status = '{ORDER_UNPAID}'"
    )
    return cancellations.selectExpr(
        "id AS order_id", "image.operate_time AS cancel_time", *CHANGE_ORDER, "day"
    )


def parse_successful_payments(messages: DataFrame) -> DataFrame:
    """Parse the updates that change a payment's status to succeeded."""
    fields = ["payment_status", "order_id", "payment_type", "callback_time"]
    changes = parse_changes(
        prefilter_payloads(messages, [PAYMENT_SUCCEEDED]), ["payment_info"], fields
    )
    return changes.filter(
        is_transition_to("payment_status", PAYMENT_SUCCEEDED)
    ).selectExpr(
        "image.order_id",
        "image.payment_type AS payment_type_code",
        "image.callback_time",
        *CHANGE_ORDER,
        "day",
    )


def _select_outcome_columns(matched: DataFrame, *event_columns: str) -> DataFrame:
    return matched.selectExpr(
        "* EXCEPT (event, date_id, ts_ms)",
        *event_columns,
        "event.ts_ms",
        "ts_ms AS line_ms",
    )


def match_cancellations(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Join each line to its order's latest cancellation. ``ts_ms`` is the event time, or null if unmatched."""
    matched = join_latest(
        lines,
        {"event": events},
        ["order_id"],
        SETTLEMENT_WINDOW_MS,
        SETTLEMENT_WINDOW_MS,
    )
    return _select_outcome_columns(
        matched, "event.cancel_time", f"{field_day('event.cancel_time')} AS date_id"
    )


def match_payments(
    lines: DataFrame, events: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Join each line to the latest payment of a known type within its payment window.

    ``ts_ms`` is the payment's event time, or null if unmatched.
    """
    valid_payments = lookup_code_name(
        events, dictionary, "payment_type_code", "payment_type_name"
    )
    matched = join_latest(
        lines, {"event": valid_payments}, ["order_id"], CLOCK_SKEW_MS, PAYMENT_WINDOW_MS
    )
    return _select_outcome_columns(
        matched,
        "event.payment_type_code",
        "event.payment_type_name",
        "event.callback_time",
    )


def _define_outcome_table(name: str, event_schema: str) -> KeyedTable:
    # Unmatched lines are stored too, so that a newer version of a line can retract an earlier match.
    return KeyedTable(
        name,
        f"""id string, {PURCHASE_SCHEMA}, {event_schema}, sku_num bigint, {AMOUNTS_SCHEMA}, ts_ms bigint,
        line_ms bigint, msg_id bigint, line_revision bigint, revision bigint""",
        key=("id",),
        merge=partial(latest, order=["line_ms", "msg_id", "line_revision", "revision"]),
        visible="ts_ms IS NOT NULL",
    )


class LineOutcomeJob(TableJob):
    """Base job that joins the order line fact to one type of order event, regardless of arrival order."""

    publishes = "outcomes"
    events: Table
    outcomes: KeyedTable

    @abstractmethod
    def read_events(self, messages: DataFrame) -> DataFrame:
        """Parse this job's events from the change topic messages."""

    @abstractmethod
    def match(self, lines: DataFrame, events: DataFrame) -> DataFrame:
        """Left-join each order line to its matching event."""

    def upstream(self) -> list[OrderLineFact]:
        return [OrderLineFact(self.house)]

    def source(self) -> DataFrame:
        lines = OrderLineFact(self.house).lines.stream()
        return union_by_name(lines, self.read_events(self.inputs.stream(CHANGE_TOPIC)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_line = "id IS NOT NULL"
        line_table = OrderLineFact(self.house).lines
        incoming = materialize(batch)
        self.events.write(incoming.filter(f"NOT {is_line}"), batch_id)
        affected = IntervalJoin(
            is_line, ["order_id"], SETTLEMENT_WINDOW_MS
        ).rows_to_redo(self.events, incoming, batch_id, line_table)
        lines = (
            affected.filter(is_line)
            .selectExpr(*line_table.columns)
            .withColumnRenamed("revision", "line_revision")
        )
        events = affected.filter(f"NOT {is_line}").selectExpr(*self.events.columns)
        self.outcomes.upsert(self.match(lines, events), batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("line_ms", "msg_id", "line_revision", "revision")


class OrderCancelFact(LineOutcomeJob):
    """Maintain the fact table of order lines that were cancelled while still unpaid."""

    name = "order_cancel_fact"
    events = Table(
        "dwd_cancellations",
        f"{_EVENT_SCHEMA}, cancel_time string, day date",
        partition_by="day",
    )
    outcomes = _define_outcome_table(
        "dwd_order_cancel", "date_id string, cancel_time string"
    )

    def read_events(self, messages: DataFrame) -> DataFrame:
        return parse_cancellations(messages)

    def match(self, lines: DataFrame, events: DataFrame) -> DataFrame:
        return match_cancellations(lines, events)


class PaymentSuccessFact(LineOutcomeJob):
    """Maintain the fact table of paid order lines, with payment details and the payment type name."""

    name = "payment_success_fact"
    public_key = ("order_detail_id",)
    events = Table(
        "dwd_payments",
        f"{_EVENT_SCHEMA}, payment_type_code string, callback_time string, day date",
        partition_by="day",
    )
    outcomes = _define_outcome_table(
        "dwd_payment_success",
        "payment_type_code string, payment_type_name string, callback_time string",
    )

    def read_events(self, messages: DataFrame) -> DataFrame:
        return parse_successful_payments(messages)

    def match(self, lines: DataFrame, events: DataFrame) -> DataFrame:
        return match_payments(lines, events, read_dictionary(self.inputs))

    def present(self, df: DataFrame) -> DataFrame:
        return as_payment_fact(super().present(df))


def as_payment_fact(paid_lines: DataFrame) -> DataFrame:
    """Rename the columns of paid order lines to match the payment fact schema."""
    return paid_lines.withColumnsRenamed(
        {"id": "order_detail_id", "split_total_amount": "split_payment_amount"}
    )


def order_cancel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each order that was cancelled while still unpaid."""
    return OrderCancelFact.run_once(spark, data_dir)


def payment_success_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line that was paid within the payment window."""
    return PaymentSuccessFact.run_once(spark, data_dir)
