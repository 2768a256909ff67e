"""Approximate traffic metrics from sketches whose size does not grow with the number of page views."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import day_text
from tillhouse.functions.fields import whole_number
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.app_log import parse_page_views
from tillhouse.sources.inputs import LOG_TOPIC, Inputs

VISITOR_SKETCHES = SnapshotTable(
    "dws_visitor_sketches", "day date, ch string, pv_ct bigint, visitors binary"
)

# 2 ** 14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# A quantile's rank error is at most the number of views divided by this value.
_QUANTILE_ACCURACY = 1_000


def estimate_rolling_visitors(sketches: DataFrame, days: int) -> DataFrame:
    """Return page views and estimated daily and rolling ``days``-day unique visitors per day and channel."""
    rolling_counts = aggregate_by_key(
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age"),
        [f"{day_text('day + age')} AS cur_date", "ch"],
        "max(pv_ct) FILTER (WHERE age = 0) AS pv_ct",
        "max(hll_sketch_estimate(visitors)) FILTER (WHERE age = 0) AS uv_1d",
        f"hll_sketch_estimate(hll_union_agg(visitors)) AS uv_{days}d",
    )
    return rolling_counts.filter("pv_ct IS NOT NULL")


def visitor_counts_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per day and channel, then estimate daily and seven-day unique visitors."""
    views = parse_page_views(Inputs(spark, data_dir).topic(LOG_TOPIC), common=["ch"])
    sketches = aggregate_by_key(
        views,
        ["day", "ch"],
        "count(*) AS pv_ct",
        f"hll_sketch_agg(mid, {_SKETCH_BITS}) AS visitors",
    )
    return estimate_rolling_visitors(
        VISITOR_SKETCHES.at(WarehouseLocation.or_scratch(spark, output)).replace(
            sketches
        ),
        days=7,
    )


def dwell_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 dwell time per page and day."""
    views = parse_page_views(
        Inputs(spark, data_dir).topic(LOG_TOPIC), page=["page_id", "during_time"]
    )
    durations = views.selectExpr(
        "day", "page_id", f"{whole_number('during_time')} AS dwell_ms"
    ).filter("dwell_ms >= 0")
    quantiles_expr = f"percentile_approx(dwell_ms, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
    return aggregate_by_key(
        durations, ["day", "page_id"], "count(*) AS view_ct", quantiles_expr
    ).selectExpr(
        f"{day_text('day')} AS cur_date",
        "page_id",
        "view_ct",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p90_ms",
        "quantiles[2] AS p99_ms",
    )
