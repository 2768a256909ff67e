"""Per-second order metrics by province and by SKU, with superseded order lines retracted."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import window_start
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import latest, union_by_name, aggregate_by_key
from tillhouse.plans.dimensions.skus import SKU_ATTRIBUTES, denormalize_skus
from tillhouse.plans.facts.order_lines import AMOUNTS_SCHEMA, OrderLineFact
from tillhouse.plans.facts.retractions import RETRACTION_WINDOW_MS, mark_retracted
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.incremental import build_signed_changelog, read_nearby_history
from tillhouse.streaming.window_reports import (
    WindowJob,
    WindowReport,
    create_window_report,
)


def with_province_name(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``province_name``, null for an unknown ``province_id``."""
    provinces = inputs.table("dim_base_province").selectExpr(
        "id AS province_id", "name AS province_name"
    )
    return join_dimension(df, provinces, ["province_id"])


def _define_versions_table(name: str, extra_columns_ddl: str) -> KeyedTable:
    return KeyedTable(
        name,
        f"id string, {extra_columns_ddl}, ts_ms bigint, msg_id bigint, line_revision bigint, day date",
        partition_by="day",
        key=("day", "msg_id"),
        merge=partial(latest, order=["line_revision"]),
    )


def _net_amount(amount_column: str) -> str:
    return f"if(is_retracted, 0, sign * coalesce({amount_column}, 0))"


class OrderWindowJob(WindowJob):
    """Aggregate order line versions into 1-second windows.

    A new version can supersede or revise a stored one, so nearby versions are aggregated both
    before and after the update, and the delta is applied to the report.
    """

    links: tuple[str, ...]
    versions: KeyedTable
    report: WindowReport

    @abstractmethod
    def amounts(self, versions: DataFrame) -> DataFrame:
        """Compute report deltas from versions with ``sign`` and ``is_retracted`` columns."""

    @abstractmethod
    def describe(self, windows: DataFrame) -> DataFrame:
        """Enrich the window aggregates with dimension columns."""

    def upstream(self) -> list[OrderLineFact]:
        return [OrderLineFact(self.house)]

    def source(self) -> DataFrame:
        line_versions = (
            OrderLineFact(self.house)
            .versions.stream()
            .withColumnRenamed("revision", "line_revision")
        )
        return line_versions.selectExpr(*self.versions.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.versions.upsert(batch, batch_id)
        before = None
        after = self.versions.batch(batch_id)
        history = read_nearby_history(
            self.versions,
            after,
            batch_id,
            self.links,
            max(RETRACTION_WINDOW_MS, self.report.length_ms),
        )
        if history is not None:
            before = mark_retracted(self.versions.merged(history))
            after = self.versions.merged(union_by_name(history, after))
        self.report.add(
            self.amounts(build_signed_changelog(before, mark_retracted(after))),
            batch_id,
            "ts_ms",
            self.describe,
        )


class ProvinceOrderWindow(OrderWindowJob):
    """Report order count and amount per second and province."""

    name = "province_order_window"
    links = ("id", "order_id")
    versions = _define_versions_table(
        "dws_province_order_versions",
        "order_id string, province_id string, split_total_amount decimal(16,2)",
    )
    report = create_window_report(
        "dws_province_order",
        seconds=1,
        groups=["province_id"],
        labels=["province_name"],
        sums={"order_count": "bigint", "order_amount": "decimal(38,2)"},
        visible="order_count > 0",
    )

    def amounts(self, versions: DataFrame) -> DataFrame:
        window_start_expr = window_start("ts_ms", self.report.length_ms)
        return aggregate_by_key(
            versions,
            [
                f"{window_start_expr} AS ts_ms",
                "province_id",
                "order_id",
                "sign AS order_count",
            ],
            f"sum({_net_amount('split_total_amount')}) AS order_amount",
        )

    def describe(self, windows: DataFrame) -> DataFrame:
        return with_province_name(windows, self.inputs)


class SkuOrderWindow(OrderWindowJob):
    """Report order amounts and discounts per second and SKU, enriched with SKU attributes."""

    name = "sku_order_window"
    links = ("id",)
    versions = _define_versions_table(
        "dws_sku_order_versions", f"sku_id string, {AMOUNTS_SCHEMA}"
    )
    report = create_window_report(
        "dws_sku_order",
        seconds=1,
        groups=["sku_id"],
        labels=SKU_ATTRIBUTES,
        sums={
            "original_amount": "decimal(38,4)",
            "activity_reduce_amount": "decimal(38,2)",
            "coupon_reduce_amount": "decimal(38,2)",
            "order_amount": "decimal(38,2)",
        },
    )

    def amounts(self, versions: DataFrame) -> DataFrame:
        return versions.selectExpr(
            "ts_ms",
            "sku_id",
            f"{_net_amount('split_original_amount')} AS original_amount",
            f"{_net_amount('split_activity_amount')} AS activity_reduce_amount",
            f"{_net_amount('split_coupon_amount')} AS coupon_reduce_amount",
            f"{_net_amount('split_total_amount')} AS order_amount",
        )

    def describe(self, windows: DataFrame) -> DataFrame:
        return join_dimension(windows, denormalize_skus(self.inputs), ["sku_id"])


def province_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and amount per second and province."""
    return ProvinceOrderWindow.run_once(spark, data_dir)


def sku_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order amounts and discounts per second and SKU, with product, trademark and category attributes."""
    return SkuOrderWindow.run_once(spark, data_dir)
