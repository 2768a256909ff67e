"""Date, time and window expressions in the business time zone: UTC+8, unless overridden with `in_zone`.

The time zone is embedded in each expression, so results do not depend on the system or session
time zone.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from tillhouse.functions.fields import parse_epoch_millis, full_match, quote

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

DEFAULT_ZONE = "+08:00"

_ZONE = ContextVar("time_zone", default=DEFAULT_ZONE)
_DATETIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MIN_EPOCH_MILLIS = 10_000_000_000


@contextmanager
def in_zone(zone: str) -> Iterator[None]:
    """Let the expressions that this thread builds within the block use a zone such as "Europe/Paris" or "-03:00"."""
    token = _ZONE.set(zone)
    try:
        yield
    finally:
        _ZONE.reset(token)


def _to_local(epoch_ms: str) -> str:
    return f"unix_millis(from_utc_timestamp(timestamp_millis({epoch_ms}), {quote(_ZONE.get())}))"


def _from_local(local_ms: str) -> str:
    """Convert local milliseconds to epoch milliseconds. An ambiguous local time resolves to the earlier instant."""
    return f"unix_millis(to_utc_timestamp(timestamp_millis({local_ms}), {quote(_ZONE.get())}))"


def period_index(timestamp_ms: str, duration_ms: int) -> str:
    """Return the index of the epoch-aligned period of ``duration_ms`` that contains the timestamp."""
    return f"floor(({timestamp_ms}) / {duration_ms})"


def window_start(timestamp_ms: str, duration_ms: int) -> str:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return f"({timestamp_ms} - pmod({timestamp_ms}, {duration_ms}))"


def to_local_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a local date."""
    return (
        f"date_from_unix_date(CAST({period_index(_to_local(epoch_ms), DAY_MS)} AS int))"
    )


def day_start_millis(day: str) -> str:
    """Return the start of a local date in epoch milliseconds."""
    return _from_local(f"unix_date({day}) * {DAY_MS}L")


def day_text(day: str) -> str:
    """Format a date as ``yyyy-MM-dd``."""
    return f"CAST({day} AS string)"


def compact_day(day: str) -> str:
    """Format a date as ``yyyyMMdd``."""
    return f"replace({day_text(day)}, '-', '')"


def format_local_datetime(epoch_ms: str) -> str:
    """Format epoch milliseconds as local ``yyyy-MM-dd HH:mm:ss``."""
    return f"CAST(timestampadd(SECOND, {period_index(_to_local(epoch_ms), SECOND_MS)}, TIMESTAMP_NTZ '1970-01-01') AS string)"


def _parse_local_millis(text: str) -> str:
    as_utc = f"try_cast(if({full_match(text, _DATETIME_PATTERN)}, {text} || 'Z', NULL) AS timestamp_ltz)"
    return _from_local(f"unix_millis({as_utc})")


def time_field(text: str) -> str:
    """Parse a 13-digit timestamp or a valid local ``yyyy-MM-dd HH:mm:ss`` into epoch milliseconds."""
    return f"coalesce({parse_epoch_millis(text)}, {_parse_local_millis(text)})"


def lenient_time_field(text: str) -> str:
    """Parse like `time_field`, but also accept 10-digit epoch seconds and date-only strings (as local midnight)."""
    from_seconds = f"if({full_match(text, '[0-9]{10}')}, try_cast({text} AS bigint) * {SECOND_MS}, NULL)"
    from_date = _parse_local_millis(f"({text} || ' 00:00:00')")
    return f"coalesce({time_field(text)}, {from_seconds}, {from_date})"


def field_day(text: str) -> str:
    """Return the local date of a timestamp field as ``yyyy-MM-dd``."""
    return day_text(to_local_date(time_field(text)))


def normalize_epoch_millis(epoch_time: str) -> str:
    """Normalize epoch seconds or milliseconds to milliseconds, inferring the unit from the magnitude."""
    return f"if({epoch_time} < {_MIN_EPOCH_MILLIS}, {epoch_time} * {SECOND_MS}, {epoch_time})"
