"""Incrementally export job results to external systems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.fields import format_map_entries
from tillhouse.operators.merging import latest, union_by_name
from tillhouse.plans.layers import JOBS
from tillhouse.session import SettingsError
from tillhouse.sinks import external
from tillhouse.sinks.tables import KeyedTable, Table
from tillhouse.sources.payloads import parse_string_map
from tillhouse.streaming.jobs import TableJob, Warehouse
from tillhouse.streaming.memory import StateTable

DESTINATIONS = ("folder", "kafka", "jdbc", "console")

EXPORTABLE = [name for name, job in JOBS.items() if hasattr(job, "publishes")]


class ResultExport(TableJob):
    """Export a job's result in the message format its consumers expect; ``options`` are passed to the connector.

    For keyed results, changed rows are resent in full, and deleting a previously sent row emits a
    tombstone (its key with a null value). The export tracks rows in its own state table, so it never scans the
    result table. The "folder" destination appends exactly once to ``out_<job>/table_name=<topic>``.
    """

    def __init__(
        self,
        job: TableJob,
        destination: str = "folder",
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(job.house)
        if destination not in DESTINATIONS:
            raise SettingsError(
                f"the destination must be one of {', '.join(DESTINATIONS)}"
            )
        self.name = f"export_{job.name}_to_{destination}"
        self.job = job
        self.destination = destination
        self.options = options or {}
        schema = "topic string, key string, value string, load_id bigint"
        self.topics = Table(
            f"out_{job.name}", schema, format="json", split_by="topic"
        ).at(job.house.output)

    def source(self) -> DataFrame:
        return self.job.published.stream()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        table = self.job.published
        if not isinstance(table, KeyedTable):
            self._send(self.job.outgoing(batch), batch_id)
            return
        scope = self.job.message_scope or table.key
        state_table = StateTable(
            f"{self.name}_rows",
            table.schema,
            key=table.key,
            scope=scope,
            merge=table.merge,
        )
        with state_table.at(table.location).updating(batch, batch_id) as (
            before,
            after,
        ):
            messages = self.job.outgoing(after.filter(table.visible))
            if before is not None:
                sent_messages = self.job.outgoing(
                    before.filter(table.visible)
                ).withColumnRenamed("value", "sent")
                messages = (
                    messages.join(sent_messages, ["topic", "key"], "full")
                    .filter("NOT value <=> sent")
                    .drop("sent")
                )
            self._send(messages, batch_id)

    def _send(self, messages: DataFrame, batch_id: int) -> None:
        if self.destination == "folder":
            self.topics.write(
                messages.selectExpr("*", f"{batch_id} AS load_id"), batch_id
            )
        elif self.destination == "kafka":
            external.send_to_kafka(messages, self.options)
        elif self.destination == "jdbc":
            external.append_to_database(messages, batch_id, self.options)
        else:
            print(f"{self.job.name}, batch {batch_id}")
            messages.show(truncate=False)

    def result(self) -> DataFrame:
        """Return the messages in the topic directories. Each key has at most one message per load."""
        return self.topics.read()


def publish_results(warehouse: Warehouse, job_names: Sequence[str]) -> DataFrame:
    """Run the named jobs on pending input, append changes to their topic directories and return all messages so far."""
    exports = [ResultExport(JOBS[name](warehouse)) for name in job_names]
    warehouse.run(*(export.job for export in exports))
    warehouse.run(*exports)
    return union_by_name(*(export.result() for export in exports))


def compact_messages(messages: DataFrame) -> DataFrame:
    """Apply log compaction: keep all unkeyed messages and the latest per topic and key, then drop tombstones."""
    latest_per_key = latest(
        messages.filter("key IS NOT NULL"), ["topic", "key"], ["load_id"]
    )
    return (
        union_by_name(messages.filter("key IS NULL"), latest_per_key)
        .filter("value IS NOT NULL")
        .drop("load_id")
    )


def replay_messages(messages: DataFrame) -> DataFrame:
    """Format `compact_messages` output as ``topic``, ``row_key`` (key values joined by "_") and ``fields`` (name=value)."""
    row_key = f"array_join(map_values({parse_string_map('key')}), '_') AS row_key"
    return compact_messages(messages).selectExpr(
        "topic", row_key, f"{format_map_entries(parse_string_map('value'))} AS fields"
    )
