"""Repair the new-visitor flag, which apps incorrectly set again after a reinstall or a cleared cache."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.clock import SECOND_MS, to_local_date
from tillhouse.operators.expiring_memory import with_ttl_state
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import (
    earliest,
    latest,
    union_by_name,
    aggregate_by_key,
)
from tillhouse.operators.salting import salted_join
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.app_log import RECORD_ORDER, parse_records
from tillhouse.sources.inputs import LOG_TOPIC
from tillhouse.streaming.incremental import collect_day_partitions
from tillhouse.streaming.jobs import TableJob, Warehouse
from tillhouse.streaming.memory import StateTable

IS_REPORTED_NEW = "sent_is_new <=> '1'"


def define_first_record_state(name: str) -> StateTable:
    """Define the state table that holds each device's earliest record."""
    return StateTable(
        name,
        "mid string, ts bigint, msg_id bigint, sent_is_new string, day date",
        key=("mid",),
        scope=("mid",),
        merge=partial(earliest, order=RECORD_ORDER),
    )


class NewVisitorFlagRepair:
    """Repair flags for one micro-batch: a device is new only on its first-seen day, and only if reported as new.

    ``before`` and ``after`` hold the earliest record of each device in the batch, before and after applying it.
    """

    def __init__(
        self, before: DataFrame | None, after: DataFrame, batch_id: int
    ) -> None:
        self._batch_id = batch_id
        self._before = before
        self._new_days = after.filter(IS_REPORTED_NEW).selectExpr(
            "mid", "day", "'1' AS is_new"
        )

    def repaired(self, records: DataFrame) -> DataFrame:
        """Add the repaired ``is_new`` flag to ``records``. Only records reported as new need the lookup."""
        passthrough = records.filter(f"NOT {IS_REPORTED_NEW}").selectExpr(
            "*", "sent_is_new AS is_new"
        )
        reported_new = self._with_flag(records.filter(IS_REPORTED_NEW))
        return union_by_name(passthrough, reported_new).selectExpr(
            "*", "false AS is_correction"
        )

    def corrections(self, table: Table) -> DataFrame | None:
        """Return the rows in ``table`` whose flag changes because a late-arriving record is now the earliest."""
        if self._before is None:
            return None
        changed = self._with_flag(self._before).filter(
            f"(is_new = '1') <> ({IS_REPORTED_NEW})"
        )
        device_days = materialize(changed.select("mid", "day", "is_new"))
        reported_new = (
            table.history(self._batch_id, collect_day_partitions(device_days))
            .filter(IS_REPORTED_NEW)
            .drop("is_new")
        )
        return salted_join(
            reported_new, device_days, ["mid", "day"], "msg_id"
        ).withColumn("is_correction", lit(True))

    def _with_flag(self, df: DataFrame) -> DataFrame:
        return salted_join(df, self._new_days, ["mid", "day"], "msg_id", "left").fillna(
            {"is_new": "0"}
        )


def repair_flags_with_ttl(records: DataFrame, ttl_ms: int) -> DataFrame:
    """Add ``is_new``, repaired using each device's first-seen day, kept in state that expires after ``ttl_ms``.

    For a device not reported as new, the previous day is stored as its first-seen day.
    """
    event_day = f"unix_date({to_local_date('ts_ms')})"
    state_candidates = records.selectExpr(
        "msg_id",
        "mid",
        "ts_ms",
        "sent_is_new",
        f"{event_day} - if({IS_REPORTED_NEW}, 0, 1) AS offer",
    )
    return with_ttl_state(state_candidates, "mid", ttl_ms).selectExpr(
        "*",
        f"if({IS_REPORTED_NEW} AND held <> {event_day}, '0', sent_is_new) AS is_new",
        f"{to_local_date('ts_ms')} AS day",
    )


class ExpiringFlagRepair(TableJob):
    """Repair the new-visitor flag using per-device state that expires after ``ttl_seconds``.

    Each output record stores when its state was set, so the job needs no separate state store.
    Each batch replays a device's records from the last state that its incoming records could still see.
    """

    name = "new_visitor_repair_expiring"
    publishes = "records"
    public_key = ("msg_id",)
    records = KeyedTable(
        "dwd_log_expiring_flags",
        """msg_id bigint, mid string, ts_ms bigint, sent_is_new string, is_new string, held_ms bigint,
        revision bigint, day date""",
        partition_by="day",
        key=("day", "mid", "msg_id"),
        merge=partial(latest, order=["revision"]),
    )

    def __init__(self, warehouse: Warehouse, ttl_seconds: int = 10) -> None:
        super().__init__(warehouse)
        self.ttl_ms = ttl_seconds * SECOND_MS

    def source(self) -> DataFrame:
        return self.inputs.stream(LOG_TOPIC)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = parse_records(batch, common=["is_new"]).selectExpr(
            "msg_id", "mid", "ts AS ts_ms", "is_new AS sent_is_new"
        )
        if batch_id == 0:
            self.records.write(repair_flags_with_ttl(records, self.ttl_ms), batch_id)
            return
        records = materialize(records)
        affected = self._reopened(self.records.history(batch_id), records)
        repaired = repair_flags_with_ttl(union_by_name(records, affected), self.ttl_ms)
        old_outcomes = affected.selectExpr(
            "msg_id", "struct(held_ms, is_new) AS outcome"
        )
        new_outcomes = repaired.selectExpr("*", "struct(held_ms, is_new) AS outcome")
        self.records.write(
            new_outcomes.join(old_outcomes, ["msg_id", "outcome"], "left_anti"),
            batch_id,
        )

    def _reopened(self, history: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return stored records whose state was set at most one TTL before the device's earliest incoming record."""
        lower_bounds = aggregate_by_key(
            incoming, ["mid"], f"min(ts_ms) - {self.ttl_ms} AS from_ms"
        )
        earliest_ms = lower_bounds.selectExpr("min(from_ms)").first()[0]
        recent = history.filter(
            "false"
            if earliest_ms is None
            else f"day >= {to_local_date(f'{earliest_ms}L')}"
        )
        candidates = join_dimension(recent, lower_bounds, ["mid"], "inner").filter(
            "ts_ms >= from_ms"
        )
        return materialize(
            latest(candidates, ["msg_id"], ["revision"]).filter("held_ms >= from_ms")
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("msg_id", "mid", "ts_ms AS ts", "sent_is_new", "is_new")


def new_visitor_repair_expiring(
    spark: SparkSession, data_dir: str, ttl_seconds: int = 10
) -> DataFrame:
    """Return every log record with its new-visitor flag, both as reported and as repaired using state with a TTL."""
    return ExpiringFlagRepair.run_once(spark, data_dir, ttl_seconds=ttl_seconds)
