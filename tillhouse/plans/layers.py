"""Registry of streaming jobs and the entry point for running any subset of them."""

import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.folders import HadoopFileSystem
from tillhouse.functions.clock import DEFAULT_ZONE
from tillhouse.functions.fields import total
from tillhouse.operators.merging import union_by_name
from tillhouse.plans.comments import moderation, ratings, repeats, widening
from tillhouse.plans.dimensions import serving, skus, sync
from tillhouse.plans.facts import (
    cart_changelog,
    carts,
    line_outcomes,
    log_split,
    new_visitors,
    order_lines,
    orders,
    refunds,
    retractions,
    routing,
)
from tillhouse.plans.ingest import archives, change_feed, cleaning, log_files, mirror
from tillhouse.plans.search import counts
from tillhouse.plans.windows import closing, delivery, page_views, users
from tillhouse.plans.windows import orders as order_windows
from tillhouse.session import SettingsError
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.jobs import StreamJob, Warehouse

JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        change_feed.ChangeFeed,
        log_files.LogFileIngest,
        cleaning.ChangeQuarantine,
        cleaning.RedeliveryDedup,
        archives.ChangeLogArchive,
        archives.DayBucketArchive,
        mirror.ChangeCompaction,
        sync.DimensionSync,
        sync.HashedDimensionSync,
        serving.DimensionCatalog,
        skus.DimensionMerge,
        skus.SkuDimensionMerge,
        log_split.LogSplit,
        new_visitors.ExpiringFlagRepair,
        routing.FactRouting,
        carts.CartAddFact,
        carts.CartLake,
        cart_changelog.CartLakeChangelog,
        order_lines.OrderLineFact,
        line_outcomes.OrderCancelFact,
        line_outcomes.PaymentSuccessFact,
        refunds.RefundRequestFact,
        refunds.RefundPaidFact,
        retractions.OrderAmountRetractions,
        orders.OrderLifecycle,
        orders.OrderStatusHistory,
        orders.UnpaidOrderAlerts,
        ratings.CommentFact,
        widening.CommentOrderWide,
        moderation.CommentModeration,
        repeats.ApproximateCommentDedup,
        page_views.LayeredPageViewWindow,
        page_views.HomeDetailWindow,
        users.UserLoginWindow,
        users.CartUserWindow,
        users.UserRegisterWindow,
        order_windows.ProvinceOrderWindow,
        order_windows.SkuOrderWindow,
        counts.KeywordWindow,
        counts.TrendingKeywords,
        closing.WatermarkedPageCounts,
        delivery.ArrivalTimeWindow,
    )
}

# Core warehouse jobs, each mapped to the column summed for its control total.
CORE_JOBS = {
    "log_split": "pos",
    "cart_add_fact": "sku_num",
    "order_detail_fact": "split_total_amount",
    "order_cancel_fact": "split_total_amount",
    "payment_success_fact": "split_payment_amount",
    "page_view_window": "uv_ct",
    "cart_user_window": "cart_add_uu_ct",
    "province_order_window": "order_amount",
}


def _filter_job_options(
    job_name: str, options: Mapping[str, object]
) -> dict[str, object]:
    """Return the subset of ``options`` accepted by the job's constructor."""
    accepted = set(inspect.signature(JOBS[job_name]).parameters) - {"house"}
    return {option: value for option, value in options.items() if option in accepted}


def validate_settings(
    job_names: Sequence[str],
    inputs: Inputs,
    output: str,
    state: str,
    options: Mapping[str, object],
) -> None:
    """Validate the run settings, raising a single `SettingsError` that lists all failures."""
    errors = [f"there is no job named {name}" for name in job_names if name not in JOBS]
    if not job_names:
        errors.append("no job is named")
    paths = {"input": inputs.folder, "output": output, "state": state}
    errors += [
        f"the {role} location is missing" for role, path in paths.items() if not path
    ]
    if all(paths.values()) and len({path.rstrip("/") for path in paths.values()}) < len(
        paths
    ):
        errors.append("the input, output and state locations must differ")
    if inputs.folder and not HadoopFileSystem(inputs.spark, inputs.folder).exists(
        inputs.folder
    ):
        errors.append(f"the input location {inputs.folder} does not exist")
    accepted = {
        option
        for name in job_names
        if name in JOBS
        for option in _filter_job_options(name, options)
    }
    errors += [
        f"none of the jobs takes the option {option}"
        for option in options
        if option not in accepted
    ]
    if errors:
        raise SettingsError("; ".join(errors))


def run_warehouse(
    job_names: Sequence[str],
    inputs: Inputs,
    output: str,
    state: str,
    every: str | None = None,
    time_zone: str = DEFAULT_ZONE,
    **options: object,
) -> Warehouse:
    """Validate the settings, then run the jobs with `Warehouse.run`, resuming from the checkpoints in ``state``.

    Each job receives only the ``options`` that its constructor accepts.
    """
    validate_settings(job_names, inputs, output, state, options)
    warehouse = Warehouse(inputs, output, state, time_zone)
    warehouse.run(
        *(
            JOBS[name](warehouse, **_filter_job_options(name, options))
            for name in job_names
        ),
        every=every,
    )
    return warehouse


def compute_control_totals(
    warehouse: Warehouse, column_by_job: Mapping[str, str] = CORE_JOBS
) -> DataFrame:
    """Return the row count and control column sum of each job's stored result."""

    def compute_job_totals(name: str, column: str) -> DataFrame:
        sum_expr = total(f"CAST({column} AS decimal(28,2))")
        return (
            JOBS[name](warehouse)
            .result()
            .selectExpr(
                f"'{name}' AS job", "count(*) AS row_ct", f"{sum_expr} AS total"
            )
        )

    return union_by_name(
        *(compute_job_totals(name, column) for name, column in column_by_job.items())
    )
