"""Parsers for the shop database's CDC topic: one envelope per inserted, updated, deleted or snapshot row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.clock import to_local_date
from tillhouse.functions.fields import parse_epoch_millis, quote
from tillhouse.operators.merging import latest
from tillhouse.sources.payloads import (
    prefilter_payloads,
    parse_payload,
    string_struct_type,
)

CHANGE_ORDER = ("ts_ms", "msg_id")

# Above this many tables, prefiltering payloads by table name costs more than it saves.
MAX_PRESELECTED_TABLES = 32

_OPS = "('r', 'c', 'u', 'd')"
IS_VALID_CHANGE = f"is_object AND source_table <> '' AND op IN {_OPS} AND ts_ms IS NOT NULL AND id IS NOT NULL"

# Rejection reason for a row returned by `parse_envelopes`; null for a valid change event.
REJECTION_REASON = f"""CASE
    WHEN payload IS NULL THEN 'null_payload'
    WHEN NOT is_object THEN 'not_object'
    WHEN {IS_VALID_CHANGE} THEN NULL
    WHEN ddl IS NOT NULL THEN 'schema_change'
    WHEN coalesce(source_table, '') = '' THEN 'no_table'
    WHEN coalesce(op, '') NOT IN {_OPS} THEN 'bad_op'
    WHEN ts_ms IS NULL THEN 'bad_ts'
    ELSE 'no_id'
END"""


def parse_envelopes(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse the CDC envelope of every message, keeping invalid ones.

    ``image`` is the changed row: ``after``, or ``before`` if ``after`` is null or empty. With ``fields``,
    all three are structs of those fields, which is faster. Otherwise they are maps of all fields,
    and the source's ``db`` and ``server_id`` are also included.
    """
    if fields is None:
        row_type, source_fields = "map<string, string>", ("db", "server_id")
        has_after = "cardinality(doc.after) > 0"
    else:
        row_type, source_fields = string_struct_type(("id", "dic_code", *fields)), ()
        has_after = """doc.after IS NOT NULL
            AND (doc.after.id IS NOT NULL OR get_json_object(payload, '$.after') <> '{}')"""
    source_type = string_struct_type(("table", *source_fields))
    schema = f"before {row_type}, after {row_type}, source {source_type}, op string, ts_ms string, ddl string"
    image_expr = f"if({has_after}, doc.after, doc.before)"
    ts_expr = parse_epoch_millis("doc.ts_ms")
    return parse_payload(messages, schema, exact_numbers=True).selectExpr(
        "msg_id",
        "arrival_ms",
        "payload",
        "is_object",
        "doc.ddl",
        *(f"doc.source.{name}" for name in source_fields),
        "doc.source.table AS source_table",
        "doc.op",
        f"{ts_expr} AS ts_ms",
        f"{to_local_date(ts_expr)} AS day",
        "doc.before",
        "doc.after",
        f"{image_expr} AS image",
        f"coalesce({image_expr}.id, {image_expr}.dic_code) AS id",
    )


def parse_changes(
    messages: DataFrame, tables: Sequence[str] = (), fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the valid change events in ``messages``, optionally filtered to the source ``tables``.

    ``messages`` may also be already parsed change events that include the requested tables and fields.
    """
    if tables:
        messages = prefilter_payloads(messages, tables)
    changes = (
        messages
        if "image" in messages.columns
        else parse_envelopes(messages, fields).filter(IS_VALID_CHANGE)
    )
    return (
        changes.filter(f"source_table IN ({', '.join(map(quote, tables))})")
        if tables
        else changes
    )


def is_transition_to(field: str, value: str) -> str:
    """Build a SQL predicate for updates where ``field`` was non-null before and equals ``value`` after."""
    return (
        f"(op = 'u' AND before.{field} IS NOT NULL AND after.{field} = {quote(value)})"
    )


def live_rows(
    messages: DataFrame, tables: Sequence[str] = (), fields: Sequence[str] = ()
) -> DataFrame:
    """Return the current rows of the source tables: the latest change per id, unless it is a delete."""
    changes = parse_changes(messages, tables, fields).selectExpr(
        "source_table", "id", "op", *CHANGE_ORDER, *(f"image.{name}" for name in fields)
    )
    return latest(changes, ["source_table", "id"], CHANGE_ORDER).filter("op <> 'd'")
