"""App log audits: data quality, late-arriving records and app health metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tillhouse.functions.clock import SECOND_MS, to_local_date, day_text, window_start
from tillhouse.functions.fields import whole_number
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.timeline import add_window_columns, max_before
from tillhouse.sources.app_log import VALIDATION_STATUS, parse_log, parse_records
from tillhouse.sources.inputs import LOG_TOPIC, Inputs


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log messages by arrival date and validation status."""
    return aggregate_by_key(
        parse_log(Inputs(spark, data_dir).topic(LOG_TOPIC)),
        [
            f"{day_text(to_local_date('arrival_ms'))} AS cur_date",
            f"{VALIDATION_STATUS} AS verdict",
        ],
        "count(*) AS message_ct",
        "count(DISTINCT sender) AS sender_ct",
        "min(msg_id) AS first_msg_id",
    )


def late_record_audit(
    spark: SparkSession,
    data_dir: str,
    delays_s: Sequence[int] = (0, 3, 5),
    window_seconds: int = 10,
) -> DataFrame:
    """Count the records per day that would be late or dropped under each watermark delay.

    A record's watermark is the maximum event time seen before it (``front``) minus the delay. The record
    is late if it is older than the watermark, and dropped if its window ends at or before the watermark.
    """
    records_df = parse_records(Inputs(spark, data_dir).topic(LOG_TOPIC)).select(
        "msg_id", "ts"
    )
    window_ms = window_seconds * SECOND_MS
    with_max_ts_df = add_window_columns(
        records_df, [], ["msg_id"], {"front": max_before("ts")}
    )
    watermark = f"front - delay_s * {SECOND_MS}L"
    daily_df = aggregate_by_key(
        with_max_ts_df.withColumn("delay_s", explode(lit(list(delays_s)))),
        [f"{to_local_date('ts')} AS day", "delay_s"],
        "count(*) AS record_ct",
        f"count_if(ts < {watermark}) AS late_ct",
        f"count_if({window_start('ts', window_ms)} + {window_ms} <= {watermark}) AS lost_ct",
        "greatest(max(front - ts), 0) AS max_lag_ms",
    )
    return daily_df.selectExpr(f"{day_text('day')} AS cur_date", "* EXCEPT (day)")


def app_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate launches, loading time and errors by day and app version."""
    messages_df = Inputs(spark, data_dir).topic(LOG_TOPIC)
    records_df = parse_records(
        messages_df, common=["vc"], start=["loading_time"], err=["error_code"]
    ).selectExpr(
        "*",
        "if(has_error, mid, NULL) AS error_mid",
        f"double({whole_number('loading_time')}) AS loading_ms",
    )
    # Group by error code and by failing device in one pass; totals come from the error code grouping set.
    grouping_sets = [["day", "vc", "error_code"], ["day", "vc", "error_mid"]]
    agg_exprs = [
        "grouping(error_mid) = 1 AS by_code",
        "count(*) AS records",
        "count_if(is_launch) AS launches",
        "sum(loading_ms) AS loading_ms",
        "count(loading_ms) AS timed_launches",
        "count_if(has_error) AS errors",
    ]
    subtotals_df = records_df.groupingSets(
        grouping_sets, "day", "vc", "error_code", "error_mid"
    ).agg(*map(expr, agg_exprs))

    def sum_metric(metric: str) -> str:
        return f"sum({metric}) FILTER (WHERE by_code)"

    return aggregate_by_key(
        subtotals_df,
        [f"{day_text('day')} AS cur_date", "vc"],
        f"{sum_metric('records')} AS record_ct",
        f"{sum_metric('launches')} AS launch_ct",
        f"try_divide({sum_metric('loading_ms')}, {sum_metric('timed_launches')}) AS avg_loading_ms",
        f"{sum_metric('errors')} AS error_ct",
        "count(error_mid) AS error_device_ct",
        f"{sum_metric('errors')} / {sum_metric('records')} AS error_rate",
        "min_by(error_code, struct(-errors, error_code)) FILTER (WHERE error_code IS NOT NULL) AS top_error_code",
    )
