"""Strict parsers for the string fields of JSON messages. Invalid values become null."""


def quote(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches the regular expression."""
    anchored_pattern = quote(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(if({full_match(text, pattern)}, {text}, NULL) AS {data_type})"


def whole_number(text: str) -> str:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_if_matches(text, "-?[0-9]+", "bigint")


def amount(text: str) -> str:
    """Parse a monetary amount in plain decimal notation, rounding half up to two decimal places."""
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?", "decimal(16,2)")


def parse_epoch_millis(text: str) -> str:
    """Parse epoch milliseconds. Requiring exactly 13 digits rejects ``0`` and timestamps in seconds."""
    return _cast_if_matches(text, "[0-9]{13}", "bigint")


def line_amount(quantity: str, unit_price: str) -> str:
    """Multiply quantity by unit price, with the four decimal places used by order facts."""
    return f"try_cast({quantity} * {unit_price} AS decimal(33,4))"


def format_map_entries(map_expr: str) -> str:
    """Format a map as an array of ``key=value`` strings, sorted by key."""
    return f"transform(sort_array(map_entries({map_expr})), field -> field.key || '=' || field.value)"


def total(money: str, scale: int = 2) -> str:
    """Aggregate amounts into an exact decimal sum, returning 0 for empty or all-null input."""
    return f"CAST(coalesce(sum({money}), 0) AS decimal(38,{scale}))"


def whole_total(number: str) -> str:
    """Aggregate integers into a sum, returning 0 for all-null input and null on 64-bit overflow."""
    return f"try_sum(coalesce({number}, 0L))"
