"""Data skew audits: hot key detection and load distribution across hash buckets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import hash_bucket
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.session import materialize
from tillhouse.sources.app_log import parse_records
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs

# Many phones share this placeholder device ID, so it gets a dedicated bucket.
KNOWN_HOT_DEVICES = {"mid_00000000000": "9001"}

_COUNTERS_PER_HOT_KEY = 40


def device_hash_buckets(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 128,
    overrides: Mapping[str, str] = KNOWN_HOT_DEVICES,
) -> DataFrame:
    """Return each device's stable hash bucket, with record counts for the device and the bucket."""
    records_df = parse_records(Inputs(spark, data_dir).topic(LOG_TOPIC))
    device_counts_df = aggregate_by_key(records_df, ["mid"], "count(*) AS record_ct")
    devices_df = materialize(
        device_counts_df.selectExpr(
            "mid", f"{hash_bucket('mid', buckets, overrides)} AS bucket", "record_ct"
        )
    )
    bucket_counts_df = aggregate_by_key(
        devices_df, ["bucket"], "sum(record_ct) AS bucket_record_ct"
    )
    return join_dimension(devices_df, bucket_counts_df, ["bucket"], "inner").select(
        *devices_df.columns, "bucket_record_ct"
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which devices, SKUs and users account for at least ``share`` of the rows for their key type.

    Each task builds a frequent-items sketch and only the sketches are shuffled. The estimation error is
    well under 25% of ``share``, so a threshold of 75% of ``share`` avoids false negatives.
    """
    inputs = Inputs(spark, data_dir)
    is_line = "source_table = 'order_detail'"
    changes_df = parse_changes(
        inputs.topic(CHANGE_TOPIC),
        ["order_detail", "order_info"],
        ["sku_id", "user_id"],
    )
    keys_df = union_by_name(
        parse_records(inputs.topic(LOG_TOPIC)).selectExpr(
            "'mid' AS kind", "mid AS key_value"
        ),
        changes_df.selectExpr(
            f"if({is_line}, 'sku_id', 'user_id') AS kind",
            f"if({is_line}, image.sku_id, image.user_id) AS key_value",
        ),
    )
    top_k = int(2 / share)
    sketch_expr = f"approx_top_k(key_value, {top_k}, {int(_COUNTERS_PER_HOT_KEY / share)}) AS leaders"
    summary_df = aggregate_by_key(
        keys_df.filter("key_value IS NOT NULL"),
        ["kind"],
        sketch_expr,
        "count(*) AS total_ct",
    )
    top_keys_df = summary_df.selectExpr(
        "kind", "inline(leaders) AS (key_value, est_ct)", "total_ct"
    )
    return top_keys_df.filter(f"est_ct >= 0.75 * {share} * total_ct")
