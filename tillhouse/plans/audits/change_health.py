"""Completeness checks, consistency checks and field profiling for the CDC topic."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import amount, total
from tillhouse.operators.hot_keys import find_hot_keys
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.timeline import add_window_columns, previous
from tillhouse.sources.changes import CHANGE_ORDER, live_rows, parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs


def _fingerprint(image_col: str) -> str:
    """Build a SQL expression that hashes a row image's non-null fields, ignoring field order."""
    non_null_entries = (
        f"filter(map_entries({image_col}), field -> field.value IS NOT NULL)"
    )
    return f"unhex(sha2(coalesce(to_json(sort_array({non_null_entries})), '[]'), 256))"


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC events inconsistent with the row's previous event, indicating lost or out-of-order events.

    Payloads and row images are compared by hash, so only a few bytes per event are shuffled.
    """
    changes_df = parse_changes(Inputs(spark, data_dir).topic(CHANGE_TOPIC)).selectExpr(
        "unhex(sha2(payload, 256)) AS digest",
        "source_table",
        "id AS row_id",
        "op",
        f"{_fingerprint('before')} AS before",
        f"{_fingerprint('image')} AS image",
        *CHANGE_ORDER,
    )
    deduplicated_df = aggregate_by_key(
        changes_df, changes_df.drop("msg_id").columns, "min(msg_id) AS msg_id"
    ).drop("digest")
    key_cols = ["source_table", "row_id"]
    window_exprs = {"prior": previous("struct(msg_id, op, image)")}
    with_previous_df = add_window_columns(
        deduplicated_df,
        key_cols,
        CHANGE_ORDER,
        window_exprs,
        hot=find_hot_keys(changes_df, key_cols),
    )
    finding_expr = """CASE
        WHEN op = 'r' THEN NULL
        WHEN op = 'c' THEN if(prior.op <> 'd', 'double_insert', NULL)
        WHEN prior IS NULL THEN 'no_insert'
        WHEN prior.op = 'd' THEN 'after_delete'
        WHEN before <> prior.image THEN 'before_differs'
    END AS finding"""
    findings_df = with_previous_df.selectExpr(
        "msg_id", *key_cols, "ts_ms", finding_expr, "prior.msg_id AS previous_msg_id"
    )
    return findings_df.filter("finding IS NOT NULL")


def change_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's fields: non-null count, modification count and maximum length."""
    # Emit an extra row with a null field name per event, so the same pass also counts each table's events.
    field_names = "array_union(map_keys(image), if(op = 'u' AND before IS NOT NULL, map_keys(before), array()))"
    fields_df = parse_changes(Inputs(spark, data_dir).topic(CHANGE_TOPIC)).selectExpr(
        "*", f"explode(array_append({field_names}, NULL)) AS field_name"
    )
    profile_df = aggregate_by_key(
        fields_df,
        ["source_table", "field_name"],
        "count(*) AS sent_ct",
        "count(image[field_name]) AS filled_ct",
        "count_if(op = 'u' AND NOT before[field_name] <=> image[field_name]) AS modified_ct",
        "max(length(image[field_name])) AS max_length",
    )
    change_count_expr = "max(sent_ct) OVER (PARTITION BY source_table) AS change_ct"
    with_totals_df = profile_df.selectExpr(
        "source_table",
        "field_name",
        change_count_expr,
        "filled_ct",
        "modified_ct",
        "max_length",
    )
    return with_totals_df.filter("filled_ct > 0")


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing or orphaned lines, invalid amounts, or lines that do not sum to the total."""
    messages_df = Inputs(spark, data_dir).topic(CHANGE_TOPIC)
    is_line = "source_table = 'order_detail'"
    current_df = live_rows(
        messages_df,
        ["order_info", "order_detail"],
        ["order_id", "total_amount", "split_total_amount"],
    )
    amounts_df = current_df.selectExpr(
        f"if({is_line}, order_id, id) AS order_id",
        f"{is_line} AS is_line",
        f"{amount(f'if({is_line}, split_total_amount, total_amount)')} AS amount",
    )
    orders_df = aggregate_by_key(
        amounts_df.filter("order_id IS NOT NULL"),
        ["order_id"],
        "any(NOT is_line) AS has_header",
        "any(amount IS NULL) AS is_unreadable",
        "max(if(is_line, NULL, amount)) AS header_amount",
        "count_if(is_line) AS line_ct",
        f"{total('if(is_line, amount, NULL)')} AS line_amount",
    )
    finding_expr = """CASE
        WHEN NOT has_header THEN 'no_header'
        WHEN line_ct = 0 THEN 'no_lines'
        WHEN is_unreadable THEN 'unreadable'
        WHEN header_amount <> line_amount THEN 'mismatch'
    END AS finding"""
    findings_df = orders_df.selectExpr(
        "order_id", finding_expr, "header_amount", "line_ct", "line_amount"
    )
    return findings_df.filter("finding IS NOT NULL")
