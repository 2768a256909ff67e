"""Parsers for the app log topic, which has one JSON record per page view or app launch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.clock import to_local_date
from tillhouse.functions.fields import parse_epoch_millis
from tillhouse.sources.payloads import (
    prefilter_payloads,
    parse_payload,
    string_struct_type,
)

RECORD_ORDER = ("ts", "msg_id")

IS_VALID_RECORD = "(is_object AND mid <> '' AND ts IS NOT NULL)"

# Validation result for a row returned by `parse_log`.
VALIDATION_STATUS = """CASE
    WHEN payload IS NULL THEN 'null_payload'
    WHEN NOT is_object THEN 'not_object'
    WHEN coalesce(mid, '') = '' THEN 'no_mid'
    WHEN ts IS NULL THEN 'bad_ts'
    ELSE 'ok'
END"""

# A page view with no previous page starts a session.
IS_SESSION_START = "(coalesce(last_page_id, '') = '')"

_LIST_SECTIONS = ("displays", "actions")


def parse_log(messages: DataFrame, **sections: Sequence[str]) -> DataFrame:
    """Parse the device id, timestamp and day of every message, keeping invalid ones.

    ``sections`` selects additional fields, as in ``page=["page_id"]``; the rest of the payload is
    skipped. Each field becomes a string column, while ``displays`` and ``actions`` become arrays of structs.
    """
    fields_by_section = {
        **sections,
        "common": ("mid", *sections.get("common", ())),
        "start": sections.get("start", ("entry",)),
    }
    section_schemas = [
        (
            f"{section} array<{string_struct_type(fields)}>"
            if section in _LIST_SECTIONS
            else f"{section} {string_struct_type(fields)}"
        )
        for section, fields in fields_by_section.items()
    ]
    columns = ["doc.err IS NOT NULL AS has_error"] if "err" in sections else []
    for section, fields in sections.items():
        columns += (
            [f"doc.{section}"]
            if section in _LIST_SECTIONS
            else [f"doc.{section}.{field}" for field in fields]
        )
    ts_expr = parse_epoch_millis("doc.ts")
    return parse_payload(
        messages, ", ".join([*section_schemas, "ts string"]), exact_numbers=True
    ).selectExpr(
        "* EXCEPT (doc)",
        "doc.common.mid",
        f"{ts_expr} AS ts",
        f"{to_local_date(ts_expr)} AS day",
        "doc.start IS NOT NULL AS is_launch",
        *columns,
    )


def parse_records(messages: DataFrame, **sections: Sequence[str]) -> DataFrame:
    """Return the valid records: JSON objects with a device id and a timestamp in milliseconds."""
    return (
        parse_log(messages, **sections)
        .filter(IS_VALID_RECORD)
        .drop("payload", "is_object", "sender", "arrival_ms")
    )


def parse_page_views(messages: DataFrame, **sections: Sequence[str]) -> DataFrame:
    """Return the valid records, excluding app launches."""
    return parse_records(messages, **sections).filter("NOT is_launch").drop("is_launch")


def parse_logins(messages: DataFrame) -> DataFrame:
    """Return page views with a user id that follow the login page or start a session."""
    page_views = parse_page_views(messages, common=["uid"], page=["last_page_id"])
    return page_views.filter(
        f"uid <> '' AND (last_page_id = 'login' OR {IS_SESSION_START})"
    ).select("uid", "day", *RECORD_ORDER)


def parse_keyword_views(messages: DataFrame) -> DataFrame:
    """Return views of search result pages with their search ``phrase``."""
    page_views = parse_page_views(
        prefilter_payloads(messages, ["keyword"]),
        page=["item", "item_type", "last_page_id"],
    )
    return page_views.filter("item_type = 'keyword' AND item IS NOT NULL").selectExpr(
        "ts", "last_page_id", "item AS phrase"
    )
