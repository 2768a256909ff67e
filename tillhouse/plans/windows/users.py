"""User counts per 10-second window: first daily logins, first daily cart additions and registrations.

Each job stores the earliest event time per key. If an earlier event arrives late, the count moves to its window.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_local_date
from tillhouse.operators.merging import combine
from tillhouse.plans.dimensions.users import parse_user_inserts
from tillhouse.plans.facts.carts import CartAddFact
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.app_log import parse_logins
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC
from tillhouse.streaming.incremental import build_signed_changelog, upsert_and_compare
from tillhouse.streaming.memory import StateTable
from tillhouse.streaming.window_reports import WindowJob, create_window_report

RETURN_AFTER_DAYS = 8


class UserLoginWindow(WindowJob):
    """Count each user's first login of the day, and users returning eight or more days after their last login."""

    name = "user_login_window"
    login_days = StateTable(
        "dws_user_login_days",
        "uid string, day date, ts bigint",
        key=("uid", "day"),
        scope=("uid",),
        merge=partial(combine, using={"ts": "min"}),
    )
    report = create_window_report(
        "dws_user_login",
        seconds=10,
        sums={"back_ct": "bigint", "uu_ct": "bigint"},
        visible="uu_ct > 0",
    )

    def source(self) -> DataFrame:
        return parse_logins(self.inputs.stream(LOG_TOPIC))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A late-arriving login can also shorten the gap before the next one, so compare all of the user's login days.
        gap_days_expr = (
            "datediff(day, lag(day) OVER (PARTITION BY uid, sign ORDER BY day))"
        )
        count_exprs = (
            f"if({gap_days_expr} >= {RETURN_AFTER_DAYS}, sign, 0) AS back_ct",
            "sign AS uu_ct",
        )
        with self.login_days.updating(batch, batch_id) as state_change:
            self.report.add(
                build_signed_changelog(*state_change).selectExpr("ts", *count_exprs),
                batch_id,
                "ts",
            )


class CartUserWindow(WindowJob):
    """Count the users who add to their cart for the first time that day."""

    name = "cart_user_window"
    first_additions = KeyedTable(
        "dws_cart_user_first_additions",
        "user_id string, ts_ms bigint, day date",
        partition_by="day",
        key=("day", "user_id"),
        merge=partial(combine, using={"ts_ms": "min"}),
    )
    report = create_window_report(
        "dws_cart_user",
        seconds=10,
        sums={"cart_add_uu_ct": "bigint"},
        visible="cart_add_uu_ct > 0",
    )

    def upstream(self) -> list[CartAddFact]:
        return [CartAddFact(self.house)]

    def source(self) -> DataFrame:
        additions = (
            CartAddFact(self.house).additions.stream().filter("user_id IS NOT NULL")
        )
        return additions.selectExpr(
            "user_id", "ts_ms", f"{to_local_date('ts_ms')} AS day"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changelog = build_signed_changelog(
            *upsert_and_compare(self.first_additions, batch, batch_id)
        )
        self.report.add(
            changelog.selectExpr("ts_ms", "sign AS cart_add_uu_ct"), batch_id, "ts_ms"
        )


class UserRegisterWindow(WindowJob):
    """Count each new user account once, at its earliest insert event."""

    name = "user_register_window"
    registrations = StateTable(
        "dws_user_registrations",
        "user_id string, ts_ms bigint",
        key=("user_id",),
        scope=("user_id",),
        merge=partial(combine, using={"ts_ms": "min"}),
    )
    report = create_window_report(
        "dws_user_register",
        seconds=10,
        sums={"register_ct": "bigint"},
        visible="register_ct > 0",
    )

    def source(self) -> DataFrame:
        return parse_user_inserts(self.inputs.stream(CHANGE_TOPIC))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.registrations.updating(batch, batch_id) as state_change:
            self.report.add(
                build_signed_changelog(*state_change).selectExpr(
                    "ts_ms", "sign AS register_ct"
                ),
                batch_id,
                "ts_ms",
            )


def user_login_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of first daily logins and returning users per 10-second window."""
    return UserLoginWindow.run_once(spark, data_dir)


def cart_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users making their first cart addition of the day per 10-second window."""
    return CartUserWindow.run_once(spark, data_dir)


def user_register_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user registration counts per 10-second window."""
    return UserRegisterWindow.run_once(spark, data_dir)
