"""Enrich order lines from CDC-synced dimensions, so that newly launched SKUs resolve to a name."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.dimensions.skus import (
    SKU_ATTRIBUTES,
    DimensionMerge,
    denormalize_skus,
)
from tillhouse.plans.facts.line_outcomes import PaymentSuccessFact
from tillhouse.plans.facts.order_lines import OrderLineFact
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.jobs import Warehouse


def read_enriched_order_lines(warehouse: Warehouse) -> DataFrame:
    """Read the stored order lines and enrich them with current names from the merged dimensions.

    Dimensions are joined at read time, so renames and deletes apply to historical lines without a backfill.
    """
    dimensions = DimensionMerge(warehouse)
    payments = (
        PaymentSuccessFact(warehouse)
        .result()
        .selectExpr("order_detail_id AS id", "payment_type_code")
    )
    lines = (
        OrderLineFact(warehouse).result().drop("sku_name").join(payments, "id", "left")
    )
    lookups = (
        denormalize_skus(dimensions).select("sku_id", *SKU_ATTRIBUTES),
        dimensions.table("dim_base_province").selectExpr(
            "id AS province_id", "name AS province_name"
        ),
        dimensions.table("dim_base_dic").selectExpr(
            "id AS payment_type_code", "dic_name AS payment_type_name"
        ),
    )
    for lookup in lookups:
        lines = join_dimension(lines, lookup, lookup.columns[:1])
    dimension_columns = [column for lookup in lookups for column in lookup.columns]
    return lines.select(
        "id", "order_id", *dimension_columns, "split_total_amount", "ts_ms"
    )


def order_line_wide_synced(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every order line with its current SKU, product, trademark, category, province and payment type names.

    If ``output`` is set, read from that warehouse, which must be populated by dimension_merge and
    payment_success_fact. Otherwise, run both jobs in a scratch warehouse first.
    """
    if output:
        return read_enriched_order_lines(Warehouse(Inputs(spark, data_dir), output))
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.run(DimensionMerge(warehouse), PaymentSuccessFact(warehouse))
    return read_enriched_order_lines(warehouse)
