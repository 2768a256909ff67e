"""Refund facts: requests, and payouts confirmed by matching request and order updates."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import field_day
from tillhouse.functions.fields import amount, whole_number
from tillhouse.operators.merging import latest
from tillhouse.operators.time_joins import join_latest
from tillhouse.plans.facts.line_outcomes import SETTLEMENT_WINDOW_MS
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.changes import CHANGE_ORDER, is_transition_to, parse_changes
from tillhouse.sources.dictionary import lookup_code_name, read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.sources.payloads import prefilter_payloads
from tillhouse.sources.statuses import (
    ORDER_REFUND_OPEN,
    ORDER_REFUNDED,
    PAYMENT_SUCCEEDED,
    REFUND_COMPLETED,
)
from tillhouse.streaming.incremental import IntervalJoin
from tillhouse.streaming.jobs import TableJob

_IS_ORDER = "source_table = 'order_info'"
_IS_REQUEST = "source_table = 'order_refund_info'"
_IS_PAYOUT = "source_table = 'refund_payment'"

_SOURCE_FIELDS = ("order_id", "sku_id", "user_id", "province_id", "refund_num")
_CHANGE_COLUMNS = (
    "source_table",
    "id",
    f"if({_IS_ORDER}, id, image.order_id) AS order_id",
    "image.sku_id",
    "image.user_id",
    "image.province_id",
    f"{whole_number('image.refund_num')} AS refund_num",
    *CHANGE_ORDER,
    "day",
)
_CHANGE_SCHEMA = """source_table string, id string, order_id string, sku_id string, user_id string,
    province_id string, refund_num bigint, refund_amount decimal(16,2), ts_ms bigint, msg_id bigint, day date"""

_join_confirmation = partial(
    join_latest, behind_ms=SETTLEMENT_WINDOW_MS, ahead_ms=SETTLEMENT_WINDOW_MS
)


def parse_request_changes(messages: DataFrame) -> DataFrame:
    """Parse refund request inserts and the order updates that open a refund."""
    fields = [
        "refund_type",
        "refund_reason_type",
        "refund_reason_txt",
        "refund_amount",
        "create_time",
    ]
    changes = parse_changes(
        prefilter_payloads(messages, ["order_refund_info", ORDER_REFUND_OPEN]),
        ["order_refund_info", "order_info"],
        [*_SOURCE_FIELDS, *fields, "order_status"],
    )
    opens_refund = is_transition_to("order_status", ORDER_REFUND_OPEN)
    return changes.filter(
        f"{_IS_REQUEST} AND op = 'c' OR {_IS_ORDER} AND {opens_refund}"
    ).selectExpr(
        *_CHANGE_COLUMNS,
        "image.create_time",
        "image.refund_type AS refund_type_code",
        "image.refund_reason_type AS refund_reason_type_code",
        "image.refund_reason_txt",
        f"{amount('image.refund_amount')} AS refund_amount",
    )


def confirmed_requests(parts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return requests with known codes and a matching refund-open order update, adding the order's province."""
    requests = parts.filter(_IS_REQUEST).drop("province_id")
    for prefix in ("refund_type", "refund_reason_type"):
        requests = lookup_code_name(
            requests, dictionary, f"{prefix}_code", f"{prefix}_name"
        )
    orders = parts.filter(_IS_ORDER).selectExpr(
        "order_id", "province_id", *CHANGE_ORDER
    )
    confirmed = _join_confirmation(requests, {"header": orders}, ["order_id"]).filter(
        "header IS NOT NULL"
    )
    return confirmed.selectExpr(
        "* EXCEPT (header)",
        "header.province_id",
        f"{field_day('create_time')} AS date_id",
    )


def parse_payout_changes(messages: DataFrame) -> DataFrame:
    """Parse the payment, request and order updates that complete a refund."""
    changes = parse_changes(
        prefilter_payloads(
            messages, [PAYMENT_SUCCEEDED, REFUND_COMPLETED, ORDER_REFUNDED]
        ),
        ["refund_payment", "order_refund_info", "order_info"],
        [
            *_SOURCE_FIELDS,
            "refund_status",
            "order_status",
            "payment_type",
            "callback_time",
            "total_amount",
        ],
    )
    completion_events = changes.filter(
        f"""{_IS_PAYOUT} AND {is_transition_to("refund_status", PAYMENT_SUCCEEDED)}
        OR {_IS_REQUEST} AND {is_transition_to("refund_status", REFUND_COMPLETED)}
        OR {_IS_ORDER} AND {is_transition_to("order_status", ORDER_REFUNDED)}"""
    )
    return completion_events.selectExpr(
        *_CHANGE_COLUMNS,
        "image.payment_type AS payment_type_code",
        "image.callback_time",
        f"{amount('image.total_amount')} AS refund_amount",
    )


def confirmed_payouts(parts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return payout changes with a known payment type and matching request and order updates."""
    payouts = parts.filter(_IS_PAYOUT).drop("user_id", "province_id", "refund_num")
    requests = parts.filter(_IS_REQUEST).selectExpr(
        "order_id", "sku_id", "refund_num", *CHANGE_ORDER
    )
    orders = parts.filter(_IS_ORDER).selectExpr(
        "order_id", "user_id", "province_id", *CHANGE_ORDER
    )
    valid_payouts = lookup_code_name(
        payouts, dictionary, "payment_type_code", "payment_type_name"
    )
    with_request = _join_confirmation(
        valid_payouts, {"request": requests}, ["order_id", "sku_id"], keys_from=payouts
    )
    with_order = _join_confirmation(
        with_request, {"header": orders}, ["order_id"], keys_from=payouts
    )
    return with_order.filter("request IS NOT NULL AND header IS NOT NULL").selectExpr(
        "* EXCEPT (request, header)",
        "header.user_id",
        "header.province_id",
        "request.refund_num",
        f"{field_day('callback_time')} AS date_id",
    )


def _define_refund_table(name: str, extra_columns_ddl: str) -> KeyedTable:
    return KeyedTable(
        name,
        f"""id string, user_id string, order_id string, sku_id string, province_id string, {extra_columns_ddl},
        refund_num bigint, refund_amount decimal(16,2), ts_ms bigint, msg_id bigint, revision bigint""",
        key=("id",),
        merge=partial(latest, order=[*CHANGE_ORDER, "revision"]),
    )


class RefundJob(TableJob):
    """Upsert the latest confirmed change for each refund, handling out-of-order events."""

    publishes = "facts"
    is_subject: str
    parts: Table
    facts: KeyedTable

    @abstractmethod
    def confirmed(self, parts: DataFrame, dictionary: DataFrame) -> DataFrame:
        """Return the rows of ``parts`` that satisfy ``is_subject`` and have matching confirmation events."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.parts.append(batch_df, batch_id)
        affected_events = IntervalJoin(
            self.is_subject, ["order_id"], SETTLEMENT_WINDOW_MS
        ).rows_to_redo(self.parts, new_events, batch_id)
        self.facts.upsert(
            self.confirmed(affected_events, read_dictionary(self.inputs)), batch_id
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("msg_id", "revision")


class RefundRequestFact(RefundJob):
    """Maintain refund request facts, enriched with the order's province and the refund type and reason names."""

    name = "refund_request_fact"
    is_subject = _IS_REQUEST
    confirmed = staticmethod(confirmed_requests)
    parts = Table(
        "dwd_refund_request_parts",
        f"""{_CHANGE_SCHEMA}, create_time string, refund_type_code string, refund_reason_type_code string,
        refund_reason_txt string""",
        partition_by="day",
    )
    facts = _define_refund_table(
        "dwd_refund_request",
        """date_id string, create_time string, refund_type_code string, refund_type_name string,
        refund_reason_type_code string, refund_reason_type_name string, refund_reason_txt string""",
    )

    def source(self) -> DataFrame:
        return parse_request_changes(self.inputs.stream(CHANGE_TOPIC))


class RefundPaidFact(RefundJob):
    """Maintain the fact table of paid refunds."""

    name = "refund_paid_fact"
    is_subject = _IS_PAYOUT
    confirmed = staticmethod(confirmed_payouts)
    parts = Table(
        "dwd_refund_paid_parts",
        f"{_CHANGE_SCHEMA}, payment_type_code string, callback_time string",
        partition_by="day",
    )
    facts = _define_refund_table(
        "dwd_refund_paid",
        "payment_type_code string, payment_type_name string, date_id string, callback_time string",
    )

    def source(self) -> DataFrame:
        return parse_payout_changes(self.inputs.stream(CHANGE_TOPIC))


def refund_request_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per refund request confirmed by a matching order update."""
    return RefundRequestFact.run_once(spark, data_dir)


def refund_paid_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per refund payout confirmed by matching request and order updates."""
    return RefundPaidFact.run_once(spark, data_dir)
