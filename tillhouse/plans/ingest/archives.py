"""Archives of the change and log topics, for audits and for rebuilding the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tillhouse.functions.clock import compact_day, to_local_date, normalize_epoch_millis
from tillhouse.functions.fields import full_match
from tillhouse.functions.keys import safe_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import latest, aggregate_by_key
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, WarehouseLocation, SnapshotTable, Table
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs
from tillhouse.sources.payloads import parse_payload
from tillhouse.streaming.jobs import TableJob, Warehouse

ERROR_BUCKET = "error_bucket"
# Storage size per message, excluding the payload.
_ROW_OVERHEAD_BYTES = 12

CHANGES_BY_DAY = SnapshotTable(
    "ods_changes_by_day",
    """msg_id bigint, source_table string, id string, ts_ms bigint, payload string, day date, ds string,
    table_folder string""",
    split_by="ds",
    partition_by="table_folder",
)


class ChangeLogArchive(TableJob):
    """Maintain one flat audit record per source row and change timestamp, including deletes."""

    name = "change_log_archive"
    publishes = "audit"
    public_key = ("t_name", "id")
    audit = KeyedTable(
        "ods_change_log",
        """t_name string, id string, op string, db_name string, ts string, log_before string,
        log_after string, msg_id bigint, day date""",
        partition_by="day",
        key=("day", "t_name", "id"),
        merge=partial(latest, order=["msg_id"]),
    )

    def source(self) -> DataFrame:
        return parse_changes(self.inputs.stream(CHANGE_TOPIC)).selectExpr(
            "source_table AS t_name",
            "concat_ws('_', id, ts_ms) AS id",
            "op",
            "db AS db_name",
            "CAST(ts_ms AS string) AS ts",
            "to_json(before) AS log_before",
            "to_json(after) AS log_after",
            "msg_id",
            "day",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.audit.upsert(batch_df, batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("msg_id", "day")


class DayBucketArchive(TableJob):
    """Archive raw log messages partitioned by event date, with a separate partition for malformed messages.

    Each batch uses its payload sizes to distribute each day's messages across files of roughly
    ``file_bytes`` before compression.
    """

    name = "day_bucket_archive"
    publishes = "archive"
    archive = Table(
        "ods_log_archive", "msg_id bigint, payload string, day string", split_by="day"
    )

    def __init__(self, warehouse: Warehouse, file_bytes: int = 128 << 20) -> None:
        super().__init__(warehouse)
        self.file_bytes = file_bytes

    def source(self) -> DataFrame:
        messages = parse_payload(
            self.inputs.stream(LOG_TOPIC).filter("payload IS NOT NULL"), "ts string"
        )
        ts_expr = "coalesce(doc.ts, '0')"
        day_expr = compact_day(
            to_local_date(normalize_epoch_millis(f"try_cast({ts_expr} AS bigint)"))
        )
        bucket_expr = f"if(is_object AND {full_match(ts_expr, '[0-9]{1,13}')}, {day_expr}, '{ERROR_BUCKET}')"
        return messages.selectExpr("msg_id", "payload", f"{bucket_expr} AS day")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = materialize(batch_df)
        file_count_expr = f"int(ceil(sum(octet_length(payload) + {_ROW_OVERHEAD_BYTES}) / {self.file_bytes})) AS files"
        files_per_day = aggregate_by_key(messages, ["day"], file_count_expr)
        files_per_day = materialize(
            files_per_day.selectExpr("*", "sum(files) OVER (ORDER BY day) AS end")
        )
        partition_id = expr("int(end - 1 - pmod(hash(msg_id), files))")
        num_partitions = files_per_day.agg(F.max("end")).first()[0] or 1
        self.archive.write(
            join_dimension(messages, files_per_day, ["day"]).repartitionById(
                num_partitions, partition_id
            ),
            batch_id,
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "msg_id",
            f"if(day = '{ERROR_BUCKET}', day, 'day=' || day) AS bucket",
            "payload",
        )


def change_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table of all database changes, with before and after images as JSON."""
    return ChangeLogArchive.run_once(spark, data_dir)


def day_bucket_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived log message with its partition directory."""
    return DayBucketArchive.run_once(spark, data_dir)


def day_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill a date range of the change archive and return change counts per day and source table.

    The bounds are inclusive ISO dates and default to the first and last days with changes. Partitions
    outside the range are left unchanged.
    """
    start_date, end_date = (
        date.fromisoformat(day) if day else None for day in (first_day, last_day)
    )
    changes = parse_changes(Inputs(spark, data_dir).topic(CHANGE_TOPIC), fields=())
    in_range = changes.filter(
        col("day").between(start_date or col("day"), end_date or col("day"))
    )
    with_partition_cols = in_range.selectExpr(
        "*",
        f"{compact_day('day')} AS ds",
        f"{safe_name('source_table')} AS table_folder",
    )
    archive = CHANGES_BY_DAY.at(WarehouseLocation.or_scratch(spark, output))
    backfilled = archive.replace(
        with_partition_cols.hint("rebalance", "ds", "table_folder")
    )

    min_date, max_date = backfilled.selectExpr("min(day)", "max(day)").first()
    start_date, end_date = (
        start_date or min_date or end_date,
        end_date or max_date or start_date,
    )
    for partition in archive.current_folders():
        if start_date and start_date <= date.fromisoformat(partition) <= end_date:
            archive.clear(partition)
    return _count_by_day(backfilled, archive.read(), start_date, end_date)


def _count_by_day(
    backfilled: DataFrame,
    archive: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    date_range = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    date_spine = (
        archive.select("source_table").distinct().withColumn("day", explode(date_range))
    )
    counts = aggregate_by_key(
        backfilled,
        ["day", "source_table"],
        "count(*) AS changes",
        "count(DISTINCT id) AS ids",
    )
    return date_spine.join(counts, ["day", "source_table"], "left").selectExpr(
        f"CAST({compact_day('day')} AS int) AS ds",
        "source_table",
        "coalesce(changes, 0) AS change_ct",
        "coalesce(ids, 0) AS row_ct",
    )
