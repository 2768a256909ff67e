"""JDBC readers for initial snapshots and for rules stored in a relational database."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KeyRange:
    """Splits a read into ``partitions`` parallel queries. Rows outside the bounds are read too."""

    column: str
    lower: int
    upper: int
    partitions: int


def build_jdbc_options(
    connection: Mapping[str, str], table: str, key_range: KeyRange | None = None
) -> dict[str, str]:
    """Build reader options for a table or parenthesized subquery; ``connection`` holds the URL and credentials."""
    options = {"fetchsize": "10000", **connection, "dbtable": table}
    if key_range:
        options |= {
            "partitionColumn": key_range.column,
            "lowerBound": str(key_range.lower),
            "upperBound": str(key_range.upper),
            "numPartitions": str(key_range.partitions),
        }
    return options


def read_jdbc(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    key_range: KeyRange | None = None,
) -> DataFrame:
    """Read a table with its column types. Subsequent filters and limits are pushed down to the database."""
    return spark.read.load(
        format="jdbc", **build_jdbc_options(connection, table, key_range)
    )


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to camelCase (``sink_row_key`` to ``sinkRowKey``) for consumers that bind rows to objects."""
    return df.toDF(
        *(
            re.sub(r"_+(\w)", lambda match: match[1].upper(), name)
            for name in df.columns
        )
    )
