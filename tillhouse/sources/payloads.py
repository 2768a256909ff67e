"""Helpers that parse JSON message payloads once and never fail on malformed input."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.fields import quote

_FRACTION_HINT_PATTERN = quote(r"[.eE][-+]?\d++[\s,}\]]")
_NEXT_FRACTION_PATTERN = quote(
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)"
)
_OBJECT_START_PATTERN = quote(r"^\s*\{")
# Two Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0\ufdef"
_ASCII_ESCAPE = r"\u00"


def string_struct_type(fields: Iterable[str]) -> str:
    """Build a DDL struct type in which all ``fields`` are strings."""
    return f"struct<{', '.join(f'{name}: string' for name in dict.fromkeys(fields))}>"


def with_column_no_inline(df: DataFrame, expr: str, name: str) -> DataFrame:
    """Add an expensive column. The single-element explode stops Catalyst from inlining it into downstream filters."""
    return df.selectExpr("*", f"explode(array({expr})) AS {name}")


def _quote_fractions(json_expr: str, marker: str = "") -> str:
    quoted_expr = f"""regexp_replace({json_expr}, {_NEXT_FRACTION_PATTERN}, '$1"{marker}$2{marker}"')"""
    return f"if({json_expr} RLIKE {_FRACTION_HINT_PATTERN}, {quoted_expr}, {json_expr})"


def parse_string_map(json_expr: str) -> str:
    """Build SQL that parses a flat JSON object into a string map, preserving number formatting."""
    return f"from_json({_quote_fractions(json_expr)}, 'map<string, string>')"


def escape_numbers(json_expr: str) -> str:
    """Build SQL that encodes fractional numbers as marked strings, so a JSON round trip leaves them unchanged."""
    return _quote_fractions(json_expr, _NUMBER_MARKER)


def unescape_numbers(expr: str) -> str:
    """Build SQL that restores the numbers marked by `escape_numbers` in a JSON document or an extracted field."""
    unescaped_expr = f"""replace(replace(replace({expr}, '"{_NUMBER_MARKER}'), '{_NUMBER_MARKER}"'), '{_NUMBER_MARKER}')"""
    return f"if(contains({expr}, '{_NUMBER_MARKER}'), {unescaped_expr}, {expr})"


def parse_payload(
    messages: DataFrame, schema: str, exact_numbers: bool = False
) -> DataFrame:
    """Parse the payload into ``doc`` using ``schema``, and flag valid JSON objects in ``is_object``.

    Spark parses unquoted fractional numbers as doubles, which turns ``12345678.90`` into
    ``1.23456789E7``. With ``exact_numbers``, they are quoted first to preserve their original text.
    """
    json_expr = _quote_fractions("payload") if exact_numbers else "payload"
    parsed_expr = f"from_json({json_expr}, '{schema}, flaw string', map('columnNameOfCorruptRecord', 'flaw'))"
    # A corrupt record is either malformed JSON or just a schema mismatch; only these rows are parsed again.
    is_well_formed = (
        f"payload RLIKE {_OBJECT_START_PATTERN} AND try_parse_json(payload) IS NOT NULL"
    )
    return with_column_no_inline(messages, parsed_expr, "doc").selectExpr(
        "*", f"doc IS NOT NULL AND (doc.flaw IS NULL OR {is_well_formed}) AS is_object"
    )


def prefilter_payloads(messages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Drop messages whose payload cannot contain any of ``terms``, without parsing the JSON.

    An ASCII identifier appears in the payload either literally or with Unicode escapes. Already parsed
    change events have no payload column and are returned unchanged.
    """
    if "payload" not in messages.columns or not all(
        re.fullmatch(r"\w+", term, re.ASCII) for term in terms
    ):
        return messages
    minimal_terms = [
        term
        for term in terms
        if not any(other in term for other in terms if other != term)
    ]
    return messages.filter(
        " OR ".join(
            f"contains(payload, {quote(term)})"
            for term in (*minimal_terms, _ASCII_ESCAPE)
        )
    )
