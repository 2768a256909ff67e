"""Expressions for row keys, hash buckets and directory names."""

from collections.abc import Mapping
from dataclasses import dataclass

from tillhouse.functions.fields import full_match, quote


@dataclass(frozen=True)
class RowKeySpec:
    """Specification of a composite row key. Hashing distributes adjacent keys across a key-value store."""

    fields: tuple[str, ...]
    hashed_fields: tuple[str, ...] = ()
    separator: str = ""
    hash_whole: bool = False

    def __post_init__(self) -> None:
        if not self.fields or not set(self.hashed_fields) <= set(self.fields):
            raise ValueError(
                "a row key needs fields, and can hash only fields that it lists"
            )

    def expression(self) -> str:
        """Build the row key expression. Null fields are treated as empty strings."""
        key_parts = [
            (
                f"md5(coalesce({field}, ''))"
                if field in self.hashed_fields
                else f"coalesce({field}, '')"
            )
            for field in self.fields
        ]
        key = f"concat_ws({quote(self.separator)}, {', '.join(key_parts)})"
        return f"md5({key})" if self.hash_whole else key


def hash_bucket(
    key: str, num_buckets: int, overrides: Mapping[str, str] | None = None
) -> str:
    """Compute a deterministic four-digit bucket from the last three hex digits of the key's MD5 hash.

    ``overrides`` assigns dedicated buckets to known hot keys and is looked up by the lowercased key.
    """
    default_bucket = f"lpad(CAST(CAST(conv(right(md5({key}), 3), 16, 10) AS int) % {num_buckets} AS string), 4, '0')"
    if not overrides:
        return default_bucket
    entries = ", ".join(
        f"{quote(hot_key.lower())}, {quote(bucket)}"
        for hot_key, bucket in overrides.items()
    )
    return f"coalesce(try_element_at(map({entries}), lower({key})), {default_bucket})"


def safe_name(name: str) -> str:
    """Sanitize a value for use as a directory or table name, replacing unsafe names with a prefixed MD5 hash."""
    return f"if({full_match(name, '[a-z0-9][a-z0-9_]{0,99}')}, {name}, 'md5_' || md5({name}))"
