"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plans.plain_sql import load_sql, expand_sql

_JSON_COLUMNS = {"image", "log_before", "log_after"}
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may select from any of the reference SQL files."""
    return connect(data_dir).sql(expand_sql(query)).fetchall()


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if isinstance(value, list):
        return tuple(value)
    if column in _JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _to_multiset(columns: Sequence[str], rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(map(_normalize_value, columns, row)) for row in rows)


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = _to_multiset(actual.columns, actual.collect())
    expected_counts = _to_multiset(actual.columns, expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected = connect(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types)), actual.dtypes
    assert_rows(actual, expected.fetchall())


def assert_matches_reference_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches ``<name>.sql``, ignoring the log ``body`` column, which no query produces."""
    assert_matches_sql(actual.drop("body"), load_sql(name), data_dir)
