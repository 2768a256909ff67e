"""Trade facts for batch reports, computed from the change topic or read from a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.operators.merging import latest
from tillhouse.plans.comments.ratings import CommentFact, parse_rated_comments
from tillhouse.plans.facts import line_outcomes, refunds
from tillhouse.plans.facts.carts import CartAddFact, cart_additions
from tillhouse.plans.facts.order_lines import (
    OrderLineFact,
    build_line_versions,
    parse_order_line_changes,
)
from tillhouse.session import materialize, store
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.dictionary import read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs
from tillhouse.streaming.jobs import Warehouse

# All fields required by the trade facts or the user profile.
_TRADE_FIELDS = """
    activity_id activity_rule_id appraise callback_time comment_txt coupon_id create_time is_cancel operate_time
    order_detail_id order_id order_price order_status payment_status payment_type province_id refund_amount refund_num
    refund_reason_txt refund_reason_type refund_status refund_type sku_id sku_name sku_num split_activity_amount
    split_coupon_amount split_total_amount total_amount user_id user_level
""".split()
# Fields compared between the before and after images of an update.
_COMPARED_FIELDS = ("order_status", "payment_status", "refund_status", "sku_num")


class TradeFacts:
    """Compute facts from all changes in a single batch, using the same logic as the streaming jobs."""

    def __init__(self, inputs: Inputs) -> None:
        self.inputs = inputs

    def cart_additions(self) -> DataFrame:
        return cart_additions(self.messages)

    def order_lines(self) -> DataFrame:
        return self._lines

    def cancelled_lines(self) -> DataFrame:
        cancellations = line_outcomes.parse_cancellations(self.messages)
        return line_outcomes.match_cancellations(self._lines, cancellations).filter(
            "ts_ms IS NOT NULL"
        )

    def paid_lines(self) -> DataFrame:
        payments = line_outcomes.parse_successful_payments(self.messages)
        matched = line_outcomes.match_payments(self._lines, payments, self._dictionary)
        return line_outcomes.as_payment_fact(matched.filter("ts_ms IS NOT NULL"))

    def refund_requests(self) -> DataFrame:
        changes = materialize(refunds.parse_request_changes(self.messages))
        return latest(
            refunds.confirmed_requests(changes, self._dictionary), ["id"], CHANGE_ORDER
        )

    def paid_refunds(self) -> DataFrame:
        changes = materialize(refunds.parse_payout_changes(self.messages))
        return latest(
            refunds.confirmed_payouts(changes, self._dictionary), ["id"], CHANGE_ORDER
        )

    def comments(self) -> DataFrame:
        return latest(
            parse_rated_comments(self.messages, self._dictionary), ["id"], CHANGE_ORDER
        )

    @cached_property
    def messages(self) -> DataFrame:
        """The input to `parse_changes` from which the facts are derived."""
        return self.inputs.topic(CHANGE_TOPIC)

    @cached_property
    def _dictionary(self) -> DataFrame:
        return read_dictionary(self.inputs)

    @cached_property
    def _lines(self) -> DataFrame:
        versions = build_line_versions(
            materialize(parse_order_line_changes(self.messages))
        )
        return materialize(latest(versions, ["id"], CHANGE_ORDER))


class SharedTradeFacts(TradeFacts):
    """Read and parse the topic once into a shared table, for reports that use multiple facts."""

    @cached_property
    def messages(self) -> DataFrame:
        changes = parse_changes(self.inputs.topic(CHANGE_TOPIC), fields=_TRADE_FIELDS)
        image_exprs = [
            f"struct({', '.join(f'{image}.{name}' for name in _COMPARED_FIELDS)}) AS {image}"
            for image in ("before", "after")
        ]
        return store(
            changes.selectExpr(
                "source_table", "id", "op", *CHANGE_ORDER, "day", "image", *image_exprs
            )
        )


class StoredTradeFacts(TradeFacts):
    """Read the facts persisted by a warehouse's streaming jobs without rereading the topic."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.inputs)
        self.house = warehouse

    def cart_additions(self) -> DataFrame:
        return CartAddFact(self.house).result()

    def order_lines(self) -> DataFrame:
        return OrderLineFact(self.house).lines.read()

    def cancelled_lines(self) -> DataFrame:
        return line_outcomes.OrderCancelFact(self.house).result()

    def paid_lines(self) -> DataFrame:
        return line_outcomes.PaymentSuccessFact(self.house).result()

    def refund_requests(self) -> DataFrame:
        return refunds.RefundRequestFact(self.house).result()

    def paid_refunds(self) -> DataFrame:
        return refunds.RefundPaidFact(self.house).result()

    def comments(self) -> DataFrame:
        return CommentFact(self.house).result()
