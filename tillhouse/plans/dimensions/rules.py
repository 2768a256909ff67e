"""Read routing rules from their change history and manage the sink tables they define."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import safe_name
from tillhouse.operators.merging import latest, aggregate_by_key
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.tables import WarehouseLocation
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.jdbc import camel_case_columns

CELL_SCHEMA = (
    "row_key string, sink_family string, column_name string, cell_value string"
)

# Project a change's row image to the non-null fields listed in its routing rule.
PROJECTED_FIELDS = "map_filter(image, (name, value) -> value IS NOT NULL AND array_contains(column_names, name))"


def read_rule_history(inputs: Inputs) -> DataFrame:
    """Read all valid rule changes to date and derive ``column_names`` and ``change_op``."""
    valid_changes = inputs.table("route_config").filter(
        """kind IN ('dim', 'fact') AND op IN ('r', 'c', 'u', 'd')
        AND source_table IS NOT NULL AND sink_table IS NOT NULL"""
    )
    return valid_changes.selectExpr(
        "*",
        "array_distinct(array_remove(split(coalesce(sink_columns, ''), ','), '')) AS column_names",
        """CASE source_type
            WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd'
        END AS change_op""",
    )


def routing_rules_current(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Return the active routing rules, optionally with camelCase column names."""
    rules = latest(
        read_rule_history(Inputs(spark, data_dir)),
        ["kind", "source_table", "source_type"],
        ["seq"],
    )
    active_rules = rules.filter("op <> 'd'").selectExpr(
        "kind",
        "source_table",
        "source_type",
        "change_op",
        "sink_table",
        "sink_family",
        "sink_row_key",
        "column_names",
        "ts_ms AS since_ms",
    )
    return camel_case_columns(active_rules) if camel_case else active_rules


def derive_ddl_events(history: DataFrame) -> DataFrame:
    """Flag whether each dimension rule change ``drops`` and/or ``creates`` its table, given the table's prior state."""
    was_present = (
        "coalesce(lag(op) OVER (PARTITION BY sink_table ORDER BY seq) <> 'd', false)"
    )
    return history.filter("kind = 'dim'").selectExpr(
        "seq",
        "ts_ms",
        "sink_table",
        f"op IN ('u', 'd') AND {was_present} AS drops",
        f"op = 'u' OR op <> 'd' AND NOT {was_present} AS creates",
    )


def dimension_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and drop catalog tables according to the dimension rules, and summarize each table's lifecycle.

    Each create event uses its own directory, so a recreated table starts empty, while replaying
    the same events preserves any rows loaded since.
    """
    location = WarehouseLocation.or_scratch(spark, output)
    catalog = Database(location, database)
    events = derive_ddl_events(read_rule_history(Inputs(spark, data_dir)))
    commands = events.filter("drops OR creates").selectExpr(
        "*", f"{safe_name('sink_table')} AS name"
    )
    for command in commands.orderBy("seq").toLocalIterator():
        if command.drops:
            catalog.drop_table(command.name)
        if command.creates:
            table_path = (
                f"{location.root}/dim_catalog/{command.name}/rule_seq={command.seq}"
            )
            location.folders.create(table_path)
            catalog.create_table(command.name, CELL_SCHEMA, table_path)
    is_present = "count_if(creates) > count_if(drops)"
    return aggregate_by_key(
        events,
        ["sink_table"],
        f"{is_present} AS is_present",
        "count_if(creates) AS create_ct",
        "count_if(drops) AS drop_ct",
        f"if({is_present}, max_by(ts_ms, seq) FILTER (WHERE creates), NULL) AS created_ms",
    )
