"""Daily traffic, login, cart and order totals in the warehouse's time zone."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import day_start_millis, in_zone
from tillhouse.functions.fields import total, whole_total
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.plans.facts.order_lines import OrderLineFact
from tillhouse.plans.windows.page_views import PageViewWindow
from tillhouse.plans.windows.users import CartUserWindow, UserLoginWindow
from tillhouse.streaming.jobs import Warehouse

_COUNTS = (
    "pv_ct",
    "uv_ct",
    "new_uv_ct",
    "uu_ct",
    "back_ct",
    "cart_add_uu_ct",
    "line_ct",
)


def compute_local_day_totals(warehouse: Warehouse) -> DataFrame:
    """Run the page view, login, cart and order line jobs on pending input and aggregate their tables by local date."""
    jobs = [
        job_cls(warehouse)
        for job_cls in (PageViewWindow, UserLoginWindow, CartUserWindow, OrderLineFact)
    ]
    warehouse.run(*jobs)
    views, logins, carts, lines = (job.result() for job in jobs)
    metrics = union_by_name(
        views.selectExpr(
            "cur_date", "pv_ct", "uv_ct", "if(is_new = '1', uv_ct, 0) AS new_uv_ct"
        ),
        logins,
        carts,
        lines.filter("date_id IS NOT NULL").selectExpr(
            "date_id AS cur_date", "1 AS line_ct", "split_total_amount"
        ),
    )
    with in_zone(warehouse.time_zone):
        group_keys = [
            "cur_date",
            f"{day_start_millis('date(cur_date)')} AS day_start_ms",
        ]
    count_exprs = [f"{whole_total(name)} AS {name}" for name in _COUNTS]
    return aggregate_by_key(
        metrics,
        group_keys,
        *count_exprs,
        f"{total('split_total_amount')} AS order_amount",
    )


def warehouse_time_zone_run(
    spark: SparkSession, data_dir: str, time_zone: str = "Africa/Casablanca"
) -> DataFrame:
    """Compute daily totals for a warehouse running in ``time_zone``, accounting for DST transitions."""
    return compute_local_day_totals(Warehouse.scratch(spark, data_dir, time_zone))
