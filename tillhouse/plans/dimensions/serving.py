"""Serve the synced dimensions as catalog tables that other jobs can query by name."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.fields import format_map_entries
from tillhouse.functions.keys import safe_name
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.plans.dimensions.rules import read_rule_history
from tillhouse.plans.dimensions.sync import DimensionSync, group_cells_into_rows
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.tables import SnapshotTable, Table
from tillhouse.streaming.jobs import TableJob, Warehouse

_FIXED_COLUMNS = "_row_key string, _cells map<string, string>"


def _own_columns(tables: Sequence[Row]) -> set[str]:
    """Return cell names that are simple identifiers, case-insensitively unique and not the partition column."""
    names = {
        name
        for table in tables
        for name in table.column_names
        if re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII)
    }
    name_counts = Counter(name.lower() for name in (*names, "table_name"))
    return {name for name in names if name_counts[name.lower()] == 1}


def _build_schema(columns: set[str]) -> str:
    return ", ".join(
        [_FIXED_COLUMNS, *(f"`{name}` string" for name in sorted(columns))]
    )


class DimensionCatalog(TableJob):
    """Serve each synced dimension as a catalog table, created and dropped by routing rules and populated by CDC.

    Each table has ``_row_key``, a column for each cell with a valid column name, and all cells in the ``_cells`` map.
    Each batch writes a new snapshot of the affected tables and then points the catalog at it, which avoids
    merge-on-read. ``database`` is the catalog database name; by default it is derived from the warehouse location.
    """

    name = "dimension_catalog_serving"
    definitions = Table(
        "dim_catalog_definitions",
        "sink_table string, name string, rule_seqs array<bigint>, column_names array<string>",
    )
    versions = SnapshotTable("dim_served", _FIXED_COLUMNS, split_by="_sink_table")

    def __init__(self, warehouse: Warehouse, database: str | None = None) -> None:
        super().__init__(warehouse)
        self.sync = DimensionSync(warehouse)
        self.catalog = Database(warehouse.output, database, prefix="dim")

    def upstream(self) -> list[DimensionSync]:
        return [self.sync]

    def prepare(self) -> None:
        self._register()

    def source(self) -> DataFrame:
        # The rules stream is included only to trigger a batch, since a rule can change without any cell being written.
        return union_by_name(
            self.sync.cells.stream().select("sink_table"),
            self.sync.rules.stream().select("rule_seq"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = self.definitions.append(self._wanted_tables(), batch_id).collect()
        previous_tables = (
            self.definitions.batch(batch_id - 1).collect() if batch_id else []
        )
        changed_sinks = {
            row.sink_table for row in batch.select("sink_table").distinct().collect()
        }
        stale_tables = [
            table
            for table in tables
            if table.sink_table in changed_sinks or table not in previous_tables
        ]
        rows = group_cells_into_rows(
            self.sync.cells_of(
                [rule_seq for table in stale_tables for rule_seq in table.rule_seqs]
            )
        )
        columns = _own_columns(tables)
        wide_rows = rows.toDF("_sink_table", "_row_key", "_cells").withColumns(
            {c: col("_cells")[c] for c in columns}
        )
        replace(
            self.versions, schema=f"_sink_table string, {_build_schema(columns)}"
        ).write(wide_rows, batch_id)
        for table in stale_tables:
            self.versions.clear(table.name)
        self._register()

    def _wanted_tables(self) -> DataFrame:
        rule_changes = read_rule_history(self.inputs).filter("kind = 'dim'")
        active_sinks = aggregate_by_key(
            rule_changes, ["sink_table"], "max_by(op, seq) AS op"
        ).filter("op <> 'd'")
        return aggregate_by_key(
            active_sinks.join(self.sync.sink_tables(), "sink_table", "left"),
            ["sink_table", f"{safe_name('sink_table')} AS name"],
            "sort_array(collect_list(rule_seq)) AS rule_seqs",
            "sort_array(array_distinct(flatten(collect_list(column_names)))) AS column_names",
        )

    def _register(self) -> dict[str, str]:
        """Sync the catalog to the last completed batch and return a mapping of catalog name to sink table."""
        batch_count = self.versions.batch_count()
        tables = (
            self.definitions.batch(batch_count - 1).collect() if batch_count else []
        )
        sinks_by_name = {table.name: table.sink_table for table in tables}
        table_paths = self.versions.current_folders()
        for name in table_paths.keys() - sinks_by_name.keys():
            self.catalog.drop_table(name)
        for table in (table for table in tables if table.name in table_paths):
            columns = _own_columns(tables).intersection(table.column_names)
            self.catalog.point_table(
                table.name, _build_schema(columns), table_paths[table.name]
            )
        return sinks_by_name

    def result(self) -> DataFrame:
        """Read the served catalog tables by name and union them. An empty table yields one row with a null key."""
        spark = self.house.spark
        sinks_by_name = self._register()
        placeholder = spark.sql(
            "SELECT string(NULL) AS row_key, CAST(array() AS array<string>) AS fields"
        )
        dfs = [placeholder.selectExpr("'' AS sink_table", "*").limit(0)]
        for name in filter(sinks_by_name.__contains__, self.catalog.tables()):
            table = spark.table(self.catalog.qualified(name))
            rows = table.selectExpr(
                "_row_key AS row_key", f"{format_map_entries('_cells')} AS fields"
            )
            dfs.append(
                (placeholder if rows.isEmpty() else rows).withColumn(
                    "sink_table", lit(sinks_by_name[name])
                )
            )
        return union_by_name(*dfs)


def dimension_catalog_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all synced dimension rows, read from the catalog by table name, with cells formatted as name=value."""
    return DimensionCatalog.run_once(spark, data_dir)
