"""Output tables stored as Parquet or JSON directories, with exactly-once writes from ``foreachBatch``.

Each write creates one ``batch=<id>`` directory. It is staged first and committed by an atomic rename,
so readers never see partial output, and a replayed micro-batch skips the write.
Files are never modified or deleted; an upsert appends rows that supersede older ones (merge-on-read).
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.folders import NO_FILE_AGE_LIMIT_OPTIONS, HadoopFileSystem
from tillhouse.functions.keys import safe_name
from tillhouse.operators.lookup import semi_join, split_by_key_match
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.sizes import can_broadcast, estimate_source_bytes
from tillhouse.session import new_scratch_path

# Bucket count for keyed tables without an explicit partition column. Set it before the first run.
BUCKETS_SETTING = "spark.tillhouse.keyBuckets"
DEFAULT_BUCKETS = 8

# Minimum batch count and ratio of new to rewritten bytes for compaction. These keep its total cost linear.
COMPACTION_BATCHES = 16
COMPACTION_RATIO = 0.25

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def _parse_partition_value(path: str, name: str) -> str:
    """Extract the value from the ``<name>=<value>`` segment of a path."""
    return path.rsplit(f"/{name}=", 1)[1].split("/")[0]


class WarehouseLocation:
    """The root directory of a warehouse's tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders = HadoopFileSystem(spark, self.root)

    @classmethod
    def or_scratch(cls, spark: SparkSession, root: str | None) -> Self:
        """Return a location at ``root``, defaulting to a new path in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark))


@dataclass(frozen=True)
class Table:
    """An append-only table or topic. Declare it once, then bind it to a location with `at`.

    ``partition_by`` names the column, usually the day, that partitions each batch to allow partition
    pruning. ``split_by`` names a column that routes rows to one sub-table per value, ``table_name=<value>``;
    all sub-tables are written in one pass. ``write_options`` are passed to the DataFrame writer.
    """

    name: str
    schema: str
    format: str = "parquet"
    partition_by: str | None = None
    split_by: str | None = None
    write_options: Mapping[str, str] = field(default_factory=dict, hash=False)
    location: WarehouseLocation | None = field(default=None, repr=False)

    def at(self, location: WarehouseLocation) -> Self:
        """Return a copy bound to ``location``. The table is created on first write."""
        return replace(self, location=location)

    @property
    def path(self) -> str:
        return f"{self.location.root}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self._types.items()
            )
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the table's columns from ``df`` as one batch, unless that batch is already committed."""
        fs = self.location.folders
        batch_path = f"{self._ledger}/batch={batch_id}"
        if not fs.exists(batch_path):
            if batch_id and not fs.exists(f"{self._ledger}/batch={batch_id - 1}"):
                raise ValueError(
                    f"{self.path} lacks the batches before {batch_id}; check the locations"
                )
            fs.publish(
                self._draft(
                    self._placed(self.typed(df)), self.split_by and "table_name"
                ),
                batch_path,
            )
        if self.split_by:
            # The batch is now committed; a replay only finishes moving its output into the sub-tables.
            for subtable_path in fs.matching(f"{batch_path}/table_name=*"):
                fs.publish(
                    subtable_path,
                    f"{self.path}/{subtable_path.rsplit('/', 1)[1]}/batch={batch_id}",
                )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """`write` the batch and read it back, so the result can be reused without recomputation."""
        self.write(df, batch_id)
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._batches(range(batch_id, batch_id + 1))

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return self.location.folders.count(f"{self._ledger}/batch=*")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, other partitions are pruned before file listing."""
        return self.history(partitions=partitions)

    def history(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all rows, including superseded versions, optionally only from batches earlier than ``before``."""
        return union_by_name(
            *self._settled_and_recent(
                self.batch_count() if before is None else before, partitions
            )
        )

    def partitions_of(self, stored_df: DataFrame) -> set[str]:
        """Return the partition values of the input files of ``stored_df``. Does not trigger a Spark job."""
        return {
            _parse_partition_value(file, self.partition_by)
            for file in stored_df.inputFiles()
        }

    def compact(self) -> None:
        """Compact recent batches into the affected partitions once the compaction thresholds are met.

        Safe to run concurrently with reads and writes. The last batch is excluded because it may be replayed.
        """
        end_batch = self.batch_count() - 1
        compacted_count, _ = self._compacted(end_batch)
        if not self.partition_by or end_batch - compacted_count < COMPACTION_BATCHES:
            return
        base_df, delta_df = self._settled_and_recent(end_batch)
        files = delta_df.inputFiles() + (
            [] if compacted_count else base_df.inputFiles()
        )
        affected_partitions = {
            _parse_partition_value(file, self.partition_by) for file in files
        }
        if affected_partitions and estimate_source_bytes(
            delta_df
        ) >= COMPACTION_RATIO * estimate_source_bytes(
            self.history(end_batch, affected_partitions)
        ):
            affected_partitions |= self._partitions_left(base_df, delta_df)
            staging_path = self._draft(
                self._placed(self._current(end_batch, affected_partitions)).hint(
                    "rebalance", self.partition_by
                )
            )
            for partition in affected_partitions:
                self.location.folders.create(
                    f"{staging_path}/{self.partition_by}={partition}"
                )
            self.location.folders.publish(
                staging_path, f"{self.path}/_compacted/before={end_batch}"
            )

    def stream(self, *table_names: str) -> DataFrame:
        """Read all written rows as a stream, optionally limited to the sub-tables in ``table_names``."""
        partition_types = {"table_name": "string"} if self.split_by else {}
        partition_types["batch"] = "bigint"
        if self.partition_by:
            partition_types[self.partition_by] = self._types.get(
                self.partition_by, "int"
            )
        # The file stream source expects partition columns last, in directory order.
        column_types = {
            name: data_type
            for name, data_type in self._types.items()
            if name not in partition_types
        } | partition_types
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self.location.folders.create(self.path)
        path = (
            f"{self.path}/table_name={{{','.join(table_names)}}}"
            if table_names
            else self.path
        )
        df = self.location.spark.readStream.load(
            path, self.format, schema, basePath=self.path, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return df.select(*self._types)

    @cached_property
    def _types(self) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    @property
    def _ledger(self) -> str:
        return f"{self.path}/_decided" if self.split_by else self.path

    def _placed(self, df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"{safe_name(self.split_by)} AS table_name")
            if self.split_by
            else df
        )

    def _draft(self, df: DataFrame, outer_partition_column: str | None = None) -> str:
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        partition_columns = list(
            filter(None, [outer_partition_column, self.partition_by])
        )
        df.write.save(
            staging_path,
            self.format,
            partitionBy=partition_columns,
            **self.write_options,
        )
        return staging_path

    def _scan(self, paths: list[str], base_path: str) -> DataFrame:
        options = {"basePath": base_path} if paths else {}
        return self.location.spark.read.load(
            paths, self.format, self.schema, **options
        ).select(*self.columns)

    def _batches(
        self, batch_ids: range, partitions: Collection[str] | None = None
    ) -> DataFrame:
        table_glob = f"{self.path}/table_name=*" if self.split_by else self.path
        partition_glob = (
            ""
            if partitions is None
            else f"/{self.partition_by}={{{','.join(partitions)}}}"
        )
        patterns = (
            f"{table_glob}/batch={batch_id}{partition_glob}" for batch_id in batch_ids
        )
        return self._scan(
            [
                path
                for pattern in patterns
                for path in self.location.folders.matching(pattern)
            ],
            self.path,
        )

    def _current(self, before: int, partitions: Collection[str] | None) -> DataFrame:
        return self.history(before, partitions)

    def _partitions_left(self, base_df: DataFrame, delta_df: DataFrame) -> set[str]:
        """Return the partitions holding stale versions of rows that ``delta_df`` moved to another partition."""
        return set()

    def _settled_and_recent(
        self, before: int, partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows (compacted data, or else the first batch) and any delta rows written since."""
        delta_start, partition_paths = self._compacted(before)
        if delta_start:
            selected_paths = [
                path
                for partition, path in partition_paths.items()
                if partitions is None or partition in partitions
            ]
            base_df = self._scan(selected_paths, f"{self.path}/_compacted")
        else:
            delta_start = 1
            base_df = self._batches(range(min(before, 1)), partitions)
        return base_df, (
            self._batches(range(delta_start, before), partitions)
            if delta_start < before
            else None
        )

    def _compacted(self, before: int) -> tuple[int, dict[str, str]]:
        """Return the compacted batch count and each partition's latest compacted path, as of batch ``before``."""
        paths = self.location.folders.matching(
            f"{self.path}/_compacted/before=*/{self.partition_by}=*"
        )
        versions = sorted(
            (end_batch, path)
            for path in paths
            if (end_batch := int(_parse_partition_value(path, "before"))) <= before
        )
        return versions[-1][0] if versions else 0, {
            _parse_partition_value(path, self.partition_by): path
            for _, path in versions
        }


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with one row per ``key``, maintained by upserts whose cost is proportional to the batch size.

    ``merge`` reduces each key's rows to one and must be associative. Deleted rows are kept as tombstones so
    that an older, late-arriving change cannot restore them; the ``visible`` predicate filters them out. If
    declared, a ``revision`` column is set to the batch id, so a rewritten row can take precedence.
    Unless ``partition_by`` names a column, rows are hash-partitioned by key into buckets 0, 1, ...
    """

    key: Sequence[str]
    merge: MergeFunction
    visible: str = "true"
    partition_by: str = "bucket"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df``, which must already be unique by key."""
        super().write(df.selectExpr(*self._own_columns(batch_id)), batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge ``df`` into the table."""
        super().write(
            self.merged(df.selectExpr(*self._own_columns(batch_id))), batch_id
        )

    def merged(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key using the table's merge function."""
        return self.merge(df, self.key)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._current(self.batch_count(), partitions).filter(self.visible)

    def _current(self, before: int, partitions: Collection[str] | None) -> DataFrame:
        """Return one row per key. For large tables, only partitions written by multiple batches are merged.

        If the delta in those partitions is small, unchanged base rows are not shuffled.
        """
        base_df, delta_df = self._settled_and_recent(before, partitions)
        if delta_df is None:
            return base_df
        if can_broadcast(base_df):
            return self.merged(union_by_name(base_df, delta_df)).select(*self.columns)
        is_single_version = self._written_once(base_df, delta_df)
        single_version_df = union_by_name(base_df, delta_df).filter(is_single_version)
        delta_df = delta_df.filter(~is_single_version)
        matched_df, unmatched_df = split_by_key_match(
            base_df.filter(~is_single_version), delta_df, self.key
        )
        return union_by_name(
            single_version_df,
            unmatched_df,
            self.merged(union_by_name(matched_df, delta_df)),
        ).select(*self.columns)

    def _written_once(self, base_df: DataFrame, delta_df: DataFrame) -> Column:
        """Build a predicate for single-version rows: their partition is part of the key and was written only once."""
        if self.partition_by not in self.key:
            return lit(False)
        partition_batches = {
            (
                _parse_partition_value(file, self.partition_by),
                _parse_partition_value(file, "batch"),
            )
            for file in delta_df.inputFiles()
        }
        write_counts = Counter(
            [
                *self.partitions_of(base_df),
                *(partition for partition, _ in partition_batches),
            ]
        )
        single_write_partitions = [
            partition for partition, count in write_counts.items() if count == 1
        ]
        return (
            col(self.partition_by)
            .cast("string")
            .isin(single_write_partitions)
            .eqNullSafe(True)
        )

    def _partitions_left(self, base_df: DataFrame, delta_df: DataFrame) -> set[str]:
        if self.partition_by in self.key or self.partition_by not in self._types:
            return set()
        old_partitions_df = (
            semi_join(base_df, delta_df, self.key).select(self.partition_by).distinct()
        )
        return {str(partition) for partition, in old_partitions_df.collect()}

    def _placed(self, df: DataFrame) -> DataFrame:
        if self.partition_by not in self._types:
            num_buckets = int(
                self.location.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            df = df.selectExpr(
                "*", f"pmod(hash({', '.join(self.key)}), {num_buckets}) AS bucket"
            )
        return super()._placed(df)

    def _own_columns(self, batch_id: int) -> list[str]:
        return [
            f"{batch_id}L AS revision" if name == "revision" else name
            for name in self._types
        ]


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A table that is overwritten atomically. Readers see either the old snapshot or the new one.

    With ``split_by``, a write replaces only the sub-tables for which it has rows.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the new snapshot and read it back."""
        return self.append(df, self.batch_count())

    def current_folders(self) -> dict[str, str]:
        """Map the table name, or each sub-table name, to its latest snapshot directory."""
        paths = self.location.folders.matching(
            f"{self.path}/{'table_name=*/' if self.split_by else ''}batch=*"
        )
        sorted_paths = sorted(
            paths, key=lambda path: int(_parse_partition_value(path, "batch"))
        )
        return {
            path.split("/")[-2].removeprefix("table_name="): path
            for path in sorted_paths
        }

    def clear(self, name: str) -> None:
        """Truncate the sub-table ``name``, unless the latest batch wrote to it."""
        self.location.folders.create(
            f"{self.path}/table_name={name}/batch={self.batch_count() - 1}"
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        df = self._scan(list(self.current_folders().values()), self.path)
        return (
            df
            if partitions is None
            else df.filter(df[self.partition_by].isin(*partitions))
        )
