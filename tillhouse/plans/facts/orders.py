"""Order-level facts: lifecycle milestones, status history and unpaid order alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_local_date
from tillhouse.functions.fields import amount, full_match
from tillhouse.operators.merging import (
    combine,
    earliest,
    latest,
    union_by_name,
    versioned_value,
    versioned_type,
    aggregate_by_key,
)
from tillhouse.operators.time_joins import join_latest
from tillhouse.operators.timeline import add_window_columns, previous
from tillhouse.plans.facts.line_outcomes import CLOCK_SKEW_MS, PAYMENT_WINDOW_MS
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources import statuses
from tillhouse.sources.changes import CHANGE_ORDER, is_transition_to, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.incremental import create_active_days_table, earlier_rows
from tillhouse.streaming.jobs import TableJob

# Maps each milestone column to the predicate for the change events that set it.
_MILESTONES = {
    "created_ms": "op = 'c'",
    "paid_ms": is_transition_to("order_status", statuses.ORDER_PAID),
    "cancelled_ms": is_transition_to("order_status", statuses.ORDER_CANCELLED),
    "finished_ms": is_transition_to("order_status", statuses.ORDER_FINISHED),
    "refund_open_ms": is_transition_to("order_status", statuses.ORDER_REFUND_OPEN),
    "refunded_ms": is_transition_to("order_status", statuses.ORDER_REFUNDED),
}

_STATE_TYPE = "struct<user_id: string, order_status: string, total_amount: decimal(16,2), is_deleted: boolean>"


class OrderLifecycle(TableJob):
    """Maintain an accumulating snapshot of each order's current state and earliest milestone timestamps."""

    name = "order_lifecycle_snapshot"
    publishes = "snapshot"
    snapshot = KeyedTable(
        "dwd_order_lifecycle",
        f"order_id string, state {versioned_type(_STATE_TYPE)}, {' bigint, '.join(_MILESTONES)} bigint",
        key=("order_id",),
        merge=partial(combine, using=dict.fromkeys(_MILESTONES, "min")),
    )

    def source(self) -> DataFrame:
        fields = ["user_id", "order_status", "total_amount"]
        state_expr = f"struct(image.user_id, image.order_status, {amount('image.total_amount')}, op = 'd')"
        return parse_changes(
            self.inputs.stream(CHANGE_TOPIC), ["order_info"], fields
        ).selectExpr(
            "id AS order_id",
            f"{versioned_value(state_expr)} AS state",
            *(
                f"if({condition}, ts_ms, NULL) AS {name}"
                for name, condition in _MILESTONES.items()
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshot.upsert(batch_df, batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("order_id", "state.value.*", *_MILESTONES)


def build_status_history(status_events: DataFrame) -> DataFrame:
    """Build a chronological JSON array of statuses per order, dropping consecutive duplicates before aggregating."""
    with_previous = add_window_columns(
        status_events,
        ["order_id"],
        CHANGE_ORDER,
        {"previous_status": previous("status")},
    )
    steps_expr = (
        "sort_array(collect_list(struct(ts_ms, msg_id, status))).status AS steps"
    )
    return aggregate_by_key(
        with_previous.filter("NOT status <=> previous_status"), ["order_id"], steps_expr
    ).selectExpr(
        "order_id",
        "to_json(steps) AS trail",
        "size(steps) AS step_ct",
        "element_at(steps, -1) AS last_status",
    )


class OrderStatusHistory(TableJob):
    """Maintain each order's status history, inserting late-arriving changes in event-time order."""

    name = "order_status_trail"
    publishes = "trails"
    statuses_seen = Table(
        "dwd_order_statuses",
        "order_id string, status string, ts_ms bigint, msg_id bigint, day date",
        partition_by="day",
    )
    status_days = create_active_days_table("dwd_order_status_days", "order_id")
    trails = KeyedTable(
        "dwd_order_status_trail",
        "order_id string, trail string, step_ct int, last_status string, revision bigint",
        key=("order_id",),
        merge=partial(latest, order=["revision"]),
    )

    def source(self) -> DataFrame:
        changes = parse_changes(
            self.inputs.stream(CHANGE_TOPIC), ["order_info"], ["order_status"]
        )
        with_status = changes.filter(
            f"op <> 'd' AND {full_match('image.order_status', '[0-9]+')}"
        )
        return with_status.selectExpr(
            "id AS order_id", "image.order_status AS status", *CHANGE_ORDER, "day"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.statuses_seen.append(batch_df, batch_id)
        with earlier_rows(
            self.statuses_seen, self.status_days, new_events, batch_id
        ) as prior_events:
            self.trails.write(
                build_status_history(union_by_name(new_events, prior_events)), batch_id
            )

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("revision")


def flag_overdue_orders(events: DataFrame, watermark_ms: int) -> DataFrame:
    """Return created orders, setting ``is_overdue`` if the payment window expired unpaid before ``watermark_ms``."""
    inserts = events.filter("event = 'created'")
    outcome_events = {
        name: events.filter(f"event = '{name}'").selectExpr("order_id", *CHANGE_ORDER)
        for name in ("paid", "cancelled")
    }
    orders = earliest(inserts, ["order_id"], CHANGE_ORDER)
    return join_latest(
        orders,
        outcome_events,
        ["order_id"],
        ahead_ms=PAYMENT_WINDOW_MS,
        keys_from=inserts,
    ).selectExpr(
        "order_id",
        "user_id",
        "total_amount",
        "ts_ms AS created_ms",
        f"ts_ms + {PAYMENT_WINDOW_MS} AS deadline_ms",
        "cancelled IS NOT NULL AS was_cancelled",
        f"""ts_ms + {PAYMENT_WINDOW_MS} < {watermark_ms}L
            AND (paid IS NULL OR paid.ts_ms < ts_ms - {CLOCK_SKEW_MS}) AS is_overdue""",
    )


class UnpaidOrderAlerts(TableJob):
    """Raise an alert for each order that is not paid within the payment window.

    The watermark is the maximum event time across all changes. An on-time payment that arrives late retracts the alert.
    """

    name = "unpaid_order_alerts"
    publishes = "alerts"
    clock = Table("dwd_unpaid_clock", "now_ms bigint")
    events = Table(
        "dwd_unpaid_events",
        """event string, order_id string, user_id string, total_amount decimal(16,2), ts_ms bigint,
        msg_id bigint, day date""",
        partition_by="day",
    )
    event_days = create_active_days_table("dwd_unpaid_event_days", "order_id")
    alerts = KeyedTable(
        "dwd_unpaid_alerts",
        """order_id string, user_id string, total_amount decimal(16,2), created_ms bigint,
        deadline_ms bigint, was_cancelled boolean, is_overdue boolean, revision bigint""",
        key=("order_id",),
        merge=partial(latest, order=["revision"]),
        visible="is_overdue",
    )

    def source(self) -> DataFrame:
        fields = [
            "order_id",
            "user_id",
            "total_amount",
            "order_status",
            "payment_status",
        ]
        is_paid = is_transition_to("payment_status", statuses.PAYMENT_SUCCEEDED)
        return parse_changes(
            self.inputs.stream(CHANGE_TOPIC), fields=fields
        ).selectExpr(
            f"""CASE
                WHEN source_table = 'order_info' AND op = 'c' THEN 'created'
                WHEN source_table = 'order_info' AND {_MILESTONES["cancelled_ms"]} THEN 'cancelled'
                WHEN source_table = 'payment_info' AND {is_paid} THEN 'paid'
            END AS event""",
            "if(source_table = 'order_info', id, image.order_id) AS order_id",
            "image.user_id",
            f"{amount('image.total_amount')} AS total_amount",
            *CHANGE_ORDER,
            "day",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df)
        new_events = self.events.append(changes.filter("event IS NOT NULL"), batch_id)
        prev_watermark_ms = (
            self.clock.batch(batch_id - 1).first().now_ms if batch_id else 0
        )
        watermark_df = changes.selectExpr(
            f"greatest(max(ts_ms), {prev_watermark_ms}L) AS now_ms"
        )
        watermark_ms = self.clock.append(watermark_df, batch_id).first().now_ms
        affected_orders = union_by_name(
            new_events,
            self._falling_due(
                self.events.history(batch_id), prev_watermark_ms, watermark_ms
            ),
        )
        with earlier_rows(
            self.events, self.event_days, affected_orders, batch_id
        ) as prior_events:
            flagged_orders = flag_overdue_orders(
                union_by_name(new_events, prior_events), watermark_ms
            )
            # An order whose deadline had already passed may have an alert that must now be retracted.
            self.alerts.write(
                flagged_orders.filter(
                    f"is_overdue OR deadline_ms < {prev_watermark_ms}L"
                ),
                batch_id,
            )

    @staticmethod
    def _falling_due(
        events: DataFrame, prev_watermark_ms: int, watermark_ms: int
    ) -> DataFrame:
        """Return orders whose payment deadline falls between the previous and current watermarks, inclusive."""
        lower_bound, upper_bound = (
            f"{ms - PAYMENT_WINDOW_MS}L" for ms in (prev_watermark_ms, watermark_ms)
        )
        return events.filter(
            f"event = 'created' AND day >= {to_local_date(lower_bound)} AND ts_ms BETWEEN {lower_bound} AND {upper_bound}"
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("is_overdue", "revision")


def order_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its current state and milestone timestamps."""
    return OrderLifecycle.run_once(spark, data_dir)


def order_status_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its status history as a JSON array."""
    return OrderStatusHistory.run_once(spark, data_dir)


def unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order that was not paid within 30 minutes."""
    return UnpaidOrderAlerts.run_once(spark, data_dir)
