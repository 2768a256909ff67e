"""Sync dimension tables from the source database, storing them as wide-column cells by row key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_local_date
from tillhouse.functions.fields import parse_epoch_millis
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import latest, union_by_name, aggregate_by_key
from tillhouse.operators.sizes import collect_if_small
from tillhouse.plans.dimensions.rules import (
    CELL_SCHEMA,
    PROJECTED_FIELDS,
    read_rule_history,
)
from tillhouse.sinks.external import to_kafka_messages
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.changes import (
    CHANGE_ORDER,
    MAX_PRESELECTED_TABLES,
    parse_changes,
)
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.jobs import TableJob

_MAX_TIMESTAMP = f"{2**63 - 1}L"


def _join_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Inner-join changes to their routing rules and drop those with a null ``row_key``."""
    routed_changes = join_dimension(changes, rules, ["source_table"], "inner")
    return routed_changes.selectExpr("*", "image[sink_row_key] AS row_key").filter(
        "row_key IS NOT NULL"
    )


def extract_dimension_cells(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode changes into cells according to ``rules``. A delete yields one tombstone cell with a null column name."""
    source_tables = (
        collect_if_small(rules.select("source_table"), MAX_PRESELECTED_TABLES) or ()
    )
    changes = _join_rules(parse_changes(messages, source_tables), rules).filter(
        "ts_ms >= since_ms"
    )
    cells_expr = f"if(op = 'd', array(struct(NULL AS key, NULL AS value)), map_entries({PROJECTED_FIELDS}))"
    return changes.selectExpr(
        "sink_table",
        "rule_seq",
        "sink_family",
        "row_key",
        *CHANGE_ORDER,
        f"inline({cells_expr}) AS (column_name, cell_value)",
    )


def get_current_cells(cells: DataFrame) -> DataFrame:
    """Return the latest cell per row and column across all rules, excluding cells whose row was later deleted."""
    window_spec = "PARTITION BY sink_table, row_key ORDER BY column_name, ts_ms, msg_id"
    last_delete = "max(if(column_name IS NULL, struct(ts_ms, msg_id), NULL))"
    annotated = cells.selectExpr(
        "*",
        f"{last_delete} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS deleted",
        f"lead(column_name) OVER ({window_spec}) <=> column_name AS is_replaced",
    )
    return annotated.filter(
        "NOT is_replaced AND (deleted IS NULL OR struct(ts_ms, msg_id) > deleted)"
    ).select("sink_table", "row_key", "column_name", "sink_family", "cell_value")


def group_cells_into_rows(cells: DataFrame) -> DataFrame:
    """Return one row per ``sink_table`` and ``row_key``, with a ``cells`` map sorted by column name."""
    entries = "sort_array(collect_list(struct(column_name, cell_value)))"
    return aggregate_by_key(
        cells, ["sink_table", "row_key"], f"map_from_entries({entries}) AS cells"
    )


def _build_row_messages(cells: DataFrame) -> DataFrame:
    return to_kafka_messages(
        group_cells_into_rows(cells),
        "sink_table",
        "to_json(struct(row_key))",
        "to_json(cells)",
    )


class DimensionSync(TableJob):
    """Upsert and delete dimension rows in one table per sink, using dynamic routing rules.

    Each sink table is stored in the partition of the rule that created it. Updating a rule therefore starts
    an empty table, and deleting a rule removes its table from the warehouse. Rules are reloaded for each
    batch and persisted with it. Messages are archived by day, so a late-arriving rule can be backfilled
    from its effective date even if the messages have expired from the topic.
    """

    name = "dimension_sync"
    publishes = "cells"
    message_scope = ("sink_table", "row_key")
    archive = Table(
        "ods_dimension_backlog",
        "msg_id bigint, arrival_ms bigint, payload string, day date",
        partition_by="day",
    )
    rules = Table(
        "dim_rules",
        """rule_seq bigint, source_table string, sink_table string, sink_family string,
        sink_row_key string, column_names array<string>, since_ms bigint""",
    )
    cells = KeyedTable(
        "dim",
        f"sink_table string, {CELL_SCHEMA}, ts_ms bigint, msg_id bigint, rule_seq bigint",
        split_by="sink_table",
        partition_by="rule_seq",
        key=("rule_seq", "sink_table", "row_key", "column_name"),
        merge=partial(latest, order=CHANGE_ORDER),
    )

    def source(self) -> DataFrame:
        messages = self.inputs.stream(CHANGE_TOPIC).selectExpr(
            "*", "json_tuple(payload, 'ts_ms') AS time"
        )
        return messages.selectExpr(
            "*", f"{to_local_date(parse_epoch_millis('time'))} AS day"
        ).filter("day IS NOT NULL")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_rules = latest(
            read_rule_history(self.inputs).filter("kind = 'dim'"),
            ["source_table"],
            ["seq"],
        )
        active_rules = latest_rules.filter("op <> 'd'").selectExpr(
            "*", "seq AS rule_seq", "if(op = 'r', 0, ts_ms) AS since_ms"
        )
        rules = self.rules.append(active_rules, batch_id)
        new_cells = extract_dimension_cells(self.archive.append(batch, batch_id), rules)
        rule_change_cells = (
            (self._missed_cells(rules, batch_id), self._end_marks(rules, batch_id))
            if batch_id
            else ()
        )
        self.cells.upsert(union_by_name(new_cells, *rule_change_cells), batch_id)

    def _missed_cells(self, rules: DataFrame, batch_id: int) -> DataFrame | None:
        """Return backfill cells for new rules from previously archived changes."""
        new_rules = rules.join(self.rules.batch(batch_id - 1), "rule_seq", "left_anti")
        start_date = new_rules.selectExpr(to_local_date("min(since_ms)")).first()[0]
        if start_date is None:
            return None
        return extract_dimension_cells(
            self.archive.history(batch_id).filter(f"day >= DATE '{start_date}'"),
            new_rules,
        )

    def _end_marks(self, rules: DataFrame, batch_id: int) -> DataFrame | None:
        """Return final tombstones for all rows of newly retired rules, so downstream consumers see the deletes."""
        retired_rules = (
            self.rules.batch(batch_id - 1)
            .join(rules, "rule_seq", "left_anti")
            .collect()
        )
        if not retired_rules:
            return None
        retired_cells = self.cells.history(
            batch_id, [str(rule.rule_seq) for rule in retired_rules]
        )
        return retired_cells.selectExpr(
            "sink_table",
            "rule_seq",
            "row_key",
            f"{_MAX_TIMESTAMP} AS ts_ms",
            "0L AS msg_id",
        )

    def sink_tables(self) -> DataFrame:
        """Return the current sink tables with their routing rules."""
        batch_count = self.cells.batch_count()
        return self.rules.batch(batch_count - 1) if batch_count else self.rules.read()

    def sink(self, name: str) -> DataFrame:
        """Return the current cells of one sink table, reading only its partitions."""
        tables = self.sink_tables()
        rules = tables.filter(tables.sink_table == name).collect()
        if not rules:
            raise LookupError(f"no rule in force calls for a table named {name}")
        return self.cells_of([rule.rule_seq for rule in rules])

    def cells_of(self, rule_seqs: Sequence[int]) -> DataFrame:
        """Return the current cells of the sink tables populated by the given rules."""
        return get_current_cells(
            self.cells.read([str(rule_seq) for rule_seq in rule_seqs])
        )

    def result(self) -> DataFrame:
        return self.cells_of([rule.rule_seq for rule in self.sink_tables().collect()])

    def outgoing(self, cells: DataFrame) -> DataFrame:
        """Build full-row messages, with one topic per sink table."""
        last_ms_expr = (
            "max(ts_ms) OVER (PARTITION BY sink_table, row_key, rule_seq) AS last_ms"
        )
        return _build_row_messages(
            get_current_cells(
                cells.selectExpr("*", last_ms_expr).filter(
                    f"last_ms < {_MAX_TIMESTAMP}"
                )
            )
        )


class HashedDimensionSync(TableJob):
    """Forward every change to a topic and upsert full dimension rows under MD5-hashed row keys.

    Only rules from the initial snapshot apply, and rows are never deleted.
    """

    name = "dimension_sync_hashed"
    publishes = "cells"
    message_scope = ("sink_table", "row_key")
    forwarded = Table(
        "ods_forwarded_changes",
        "msg_id bigint, arrival_ms bigint, payload string, source_table string",
    )
    cells = KeyedTable(
        "dim_hashed",
        """sink_table string, row_key string, column_name string, cell_value string, ts_ms bigint,
        msg_id bigint""",
        split_by="sink_table",
        key=("sink_table", "row_key", "column_name"),
        merge=partial(latest, order=CHANGE_ORDER),
    )

    def source(self) -> DataFrame:
        changes = parse_changes(self.inputs.stream(CHANGE_TOPIC), fields=())
        return changes.select("msg_id", "arrival_ms", "payload", "source_table")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        initial_rules = read_rule_history(self.inputs).filter(
            "kind = 'dim' AND op = 'r'"
        )
        rules = latest(initial_rules, ["source_table"], ["seq"]).select(
            "source_table", "sink_table", "sink_row_key"
        )
        routed_messages = join_dimension(
            self.forwarded.append(batch, batch_id), rules, ["source_table"], "left_semi"
        )
        cells = _join_rules(
            parse_changes(routed_messages).filter("op <> 'd'"), rules
        ).selectExpr(
            "sink_table",
            "md5(row_key) AS row_key",
            *CHANGE_ORDER,
            "explode(transform_values(image, (_, text) -> coalesce(text, 'null'))) AS (column_name, cell_value)",
        )
        self.cells.upsert(cells, batch_id)

    def present(self, cells: DataFrame) -> DataFrame:
        return cells.drop(*CHANGE_ORDER)

    def outgoing(self, cells: DataFrame) -> DataFrame:
        return _build_row_messages(cells)


def dimension_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the dimension tables defined by the active routing rules."""
    return DimensionSync.run_once(spark, data_dir)


def dimension_sync_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the dimension tables loaded as full rows with hashed row keys."""
    return HashedDimensionSync.run_once(spark, data_dir)
