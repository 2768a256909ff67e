"""Base classes for streaming jobs, and the warehouse that runs them in dependency order."""

import inspect
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import chain
from typing import Self
from urllib.parse import quote, unquote

from pyspark.errors import DateTimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.folders import HadoopFileSystem
from tillhouse.functions.clock import DEFAULT_ZONE, in_zone
from tillhouse.session import (
    SettingsError,
    default_settings,
    new_scratch_path,
    get_checkpoint_dir,
)
from tillhouse.sinks.external import to_kafka_messages
from tillhouse.sinks.tables import KeyedTable, WarehouseLocation, Table
from tillhouse.sources.inputs import TOPIC_BYTES_PER_TASK, Inputs

_STREAM_SETTINGS = {
    # Much of the stored data is JSON text, which zstd compresses far better than the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Micro-batches are small but costly per byte; Spark's defaults would leave most cores idle.
    "spark.sql.files.openCostInBytes": str(TOPIC_BYTES_PER_TASK),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(TOPIC_BYTES_PER_TASK),
}
# Use RocksDB on a cluster, where state may outgrow the heap. Locally, the default state store starts faster.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_COMPACTION_INTERVAL_SECONDS = 60


def _is_valid_timezone(spark: SparkSession, time_zone: str) -> bool:
    try:
        spark._jvm.java.time.ZoneId.of(time_zone)
    except DateTimeException:
        return False
    return True


class Warehouse:
    """A deployment's storage locations: ``inputs``, ``output`` tables and checkpointed ``state``.

    Without ``state`` the warehouse can be read, but no job can run. All jobs read and write dates and
    local times in ``time_zone``, which must stay the same across restarts.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        state: str | None = None,
        time_zone: str = DEFAULT_ZONE,
    ) -> None:
        if not _is_valid_timezone(inputs.spark, time_zone):
            raise SettingsError(f"there is no time zone named {time_zone}")
        self.time_zone = time_zone
        self.spark = inputs.spark
        self.inputs = inputs
        self.output = WarehouseLocation(self.spark, output)
        self.state = state
        get_checkpoint_dir(self.spark)

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, time_zone: str = DEFAULT_ZONE
    ) -> Self:
        """Create an empty warehouse in the shared scratch directory, with inputs from ``data_dir``."""
        root = new_scratch_path(spark)
        return cls(
            Inputs(spark, data_dir), f"{root}/tables", f"{root}/state", time_zone
        )

    def run(self, *jobs: "StreamJob", every: str | None = None) -> None:
        """Run the jobs and all their upstream dependencies.

        Without ``every``, process the available input one dependency layer at a time, then return.
        With a trigger interval such as ``"5 minutes"``, run all jobs concurrently until one terminates.
        Partitioned tables are compacted here, outside any micro-batch.
        """
        layers = _layers(jobs)
        all_jobs = list(chain.from_iterable(layers))
        if every:
            with self._running(all_jobs, processingTime=every) as queries:
                while not _await_any_termination(queries, _COMPACTION_INTERVAL_SECONDS):
                    _compact_tables(all_jobs)
            return
        for layer in layers:
            with self._running(layer, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()
        _compact_tables(all_jobs)

    @contextmanager
    def _running(
        self, jobs: Iterable["StreamJob"], **trigger
    ) -> Iterator[list[StreamingQuery]]:
        """Start the jobs and yield their queries, stopping any still active on exit or error."""
        settings = _STREAM_SETTINGS | (
            {}
            if self.spark.sparkContext.master.startswith("local")
            else CLUSTER_SETTINGS
        )
        with default_settings(self.spark, settings), ExitStack() as stack:
            queries = []
            for job in jobs:
                queries.append(job.start(**trigger))
                stack.callback(queries[-1].stop)
            yield queries


class StreamJob(ABC):
    """A streaming query with its own checkpoint and exclusive write ownership of its tables.

    Tables declared on the class are bound to the warehouse's output location on instantiation.
    """

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.house = warehouse
        self.inputs = warehouse.inputs
        for attribute, table in inspect.getmembers(
            type(self), lambda member: isinstance(member, Table)
        ):
            setattr(self, attribute, table.at(warehouse.output))

    def tables(self) -> list[Table]:
        """Return the tables that the job writes."""
        return [member for member in vars(self).values() if isinstance(member, Table)]

    @classmethod
    def run_once(cls, spark: SparkSession, data_dir: str, **job_kwargs) -> DataFrame:
        """Process all input in ``data_dir`` in a scratch warehouse and return the stored result."""
        job = cls(Warehouse.scratch(spark, data_dir), **job_kwargs)
        job.house.run(job)
        return job.result()

    def upstream(self) -> Sequence["StreamJob"]:
        """Return the jobs whose output this job reads."""
        return ()

    def prepare(self) -> None:
        """Run setup before every start, such as seeding a table. Must be idempotent."""

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, fully configured except for its trigger and checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from storage."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        if not self.house.state:
            raise SettingsError(
                f"{self.name} needs a state location in which to save its progress"
            )
        checkpoint_dir = self._progress
        fs = HadoopFileSystem(self.house.spark, checkpoint_dir)
        if not fs.exists(checkpoint_dir):
            # Without a checkpoint, batch IDs restart at 0, so existing tables would treat new batches as replays.
            for table in self.tables():
                if table.batch_count():
                    raise SettingsError(
                        f"{table.path} is in use, but {checkpoint_dir} holds no progress for it"
                    )
            fs.create(checkpoint_dir)
        if (
            initial_zone := self.first_choice("time_zone", self.house.time_zone)
        ) != self.house.time_zone:
            raise SettingsError(
                f"{self.name} was started in the time zone {initial_zone} and must stay in it"
            )
        with in_zone(initial_zone):
            self.prepare()
            return (
                self.writer()
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def first_choice(self, setting: str, value: object) -> str:
        """Return a setting's value from the job's first start, persisted as a directory name in the checkpoint."""
        fs = HadoopFileSystem(self.house.spark, self._progress)
        prefix = f"{self._progress}/{setting}="
        if marker_paths := fs.matching(f"{prefix}*"):
            return unquote(marker_paths[0].rsplit("=", 1)[1])
        fs.create(prefix + quote(str(value), safe=""))
        return str(value)

    @property
    def _progress(self) -> str:
        return f"{self.house.state}/{self.name}"


class TableJob(StreamJob):
    """A job that applies each micro-batch to its tables. Every table is written in every batch.

    ``publishes`` is the attribute name of the result table. ``public_key`` lists the result's key
    columns, if they differ from that table's key. ``message_scope`` lists the key columns used to group
    rows into a single output message, if they are only a subset of the table's key.
    """

    publishes: str
    public_key: Sequence[str] = ()
    message_scope: Sequence[str] = ()

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. After a failure, Spark calls this again with the same batch."""

    def writer(self) -> DataStreamWriter:
        def apply_in_time_zone(batch_df: DataFrame, batch_id: int) -> None:
            with in_zone(self.house.time_zone):
                self.apply(batch_df, batch_id)

        return self.source().writeStream.foreachBatch(apply_in_time_zone)

    @property
    def published(self) -> Table:
        return getattr(self, self.publishes)

    def present(self, df: DataFrame) -> DataFrame:
        """Convert current rows of the published table to the public view. Override to hide internal data."""
        return df

    def result(self) -> DataFrame:
        return self.present(self.published.read())

    def outgoing(self, df: DataFrame) -> DataFrame:
        """Serialize current published rows as Kafka messages with a ``topic`` and flat JSON ``key`` and ``value``."""
        key_cols = self.public_key or (
            self.published.key if isinstance(self.published, KeyedTable) else ()
        )
        key_expr = f"to_json(struct({', '.join(key_cols)}))" if key_cols else "NULL"
        return to_kafka_messages(self.present(df), f"'{self.name}'", key_expr)


class FileSinkJob(StreamJob):
    """An append-only job that relies on Spark's built-in Parquet sink for exactly-once delivery."""

    folder_name: str
    schema: str
    partition_by: Sequence[str] = ()

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to append."""

    @property
    def folder(self) -> str:
        return f"{self.house.output.root}/{self.folder_name}"

    def writer(self) -> DataStreamWriter:
        return (
            self.rows()
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.folder)
        )

    def result(self) -> DataFrame:
        return self.house.spark.read.schema(self.schema).parquet(self.folder)


def _await_any_termination(
    queries: Sequence[StreamingQuery], timeout_seconds: int
) -> bool:
    """Wait for any query to terminate, returning False on timeout. Raise the error of a failed query."""
    for _ in range(timeout_seconds):
        if any(query.awaitTermination(1) for query in queries if not query.isActive):
            return True
        time.sleep(1)
    return False


def _compact_tables(jobs: Iterable[StreamJob]) -> None:
    for job in jobs:
        for table in job.tables():
            table.compact()


def _layers(jobs: Iterable[StreamJob]) -> list[list[StreamJob]]:
    """Topologically sort the jobs and their upstream dependencies into layers, deduplicating by name."""
    jobs_by_name = {job.name: job for job in jobs}
    depths: dict[str, int] = {}

    def get_depth(job: StreamJob) -> int:
        job = jobs_by_name.setdefault(job.name, job)
        if job.name not in depths:
            depths[job.name] = max(
                (get_depth(upstream_job) + 1 for upstream_job in job.upstream()),
                default=0,
            )
        return depths[job.name]

    max_depth = max(map(get_depth, list(jobs_by_name.values())))
    return [
        [job for job in jobs_by_name.values() if depths[job.name] == level]
        for level in range(max_depth + 1)
    ]
