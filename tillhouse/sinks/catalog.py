"""External tables in the Spark catalog. Dropping a table never deletes its data files."""

import hashlib

from pyspark.sql.types import StructType

from tillhouse.functions.fields import quote
from tillhouse.sinks.tables import WarehouseLocation


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Database:
    """A catalog database for one warehouse location. The default name is derived from a hash of its path."""

    def __init__(
        self,
        location: WarehouseLocation,
        name: str | None = None,
        prefix: str = "tillhouse",
    ) -> None:
        self.spark = location.spark
        self.name = (
            name
            or f"{prefix}_{hashlib.sha256(location.root.encode()).hexdigest()[:12]}"
        )
        quoted_path = quote(f"{location.root}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {quoted_path}"
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def tables(self) -> list[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def create_table(self, table: str, schema: str, path: str) -> None:
        """Create an external Parquet table at ``path`` unless the table already exists."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema}) "
            f"USING parquet LOCATION {quote(path)}"
        )

    def point_table(self, table: str, schema: str, path: str) -> None:
        """Set the table location to ``path``: atomically if it exists with this schema, otherwise by recreating it."""
        qualified_name = self.qualified(table)
        if self.spark.catalog.tableExists(qualified_name) and self.spark.table(
            qualified_name
        ).schema == StructType.fromDDL(schema):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {quote(path)}")
        else:
            self.drop_table(table)
            self.create_table(table, schema, path)

    def drop_table(self, table: str) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
