"""Parquet and Kafka input sources and their schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import NO_FILE_AGE_LIMIT_OPTIONS
from tillhouse.operators.sizes import estimate_source_bytes

LOG_TOPIC = "log_topic"
CHANGE_TOPIC = "db_topic"

SCHEMAS = {
    LOG_TOPIC: "msg_id bigint, arrival_ms bigint, sender string, payload string",
    CHANGE_TOPIC: "msg_id bigint, arrival_ms bigint, payload string",
    "route_config": """
        seq bigint, ts_ms bigint, kind string, op string, source_table string, source_type string,
        sink_table string, sink_columns string, sink_family string, sink_row_key string""",
    "word_files": "object_name string, body string",
    "search_box": "search_id bigint, ts bigint, phrase string",
    "unit_words": "unit string",
    "dim_sku_info": """
        id string, sku_name string, spu_id string, category3_id string, tm_id string, price string""",
    "dim_spu_info": "id string, spu_name string, category3_id string, tm_id string",
    "dim_base_trademark": "id string, tm_name string",
    "dim_base_province": "id string, name string",
    "dim_base_category3": "id string, name string, category2_id string",
    "dim_base_category2": "id string, name string, category1_id string",
    "dim_base_category1": "id string, name string",
    "dim_base_dic": "dic_code string, info struct<dic_name: string, parent_code: string>",
}

# Compressed JSON costs far more per byte to parse than Spark's file splitting assumes, so even
# this much topic data justifies a separate task.
TOPIC_BYTES_PER_TASK = 256 * 1024

_MAX_KAFKA_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class Inputs:
    """Reads each input from a Parquet file or directory named ``<name>.parquet`` under ``folder``."""

    spark: SparkSession
    folder: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    # Columns that sort a topic's messages into arrival order.
    arrival_order = ("msg_id",)

    def table(self, name: str) -> DataFrame:
        """Read the current contents of an input table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def topic(self, name: str) -> DataFrame:
        """Read a whole topic as a batch. Topics too small for file splitting are repartitioned to use idle cores."""
        messages = self.table(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = estimate_source_bytes(messages) // TOPIC_BYTES_PER_TASK
        return (
            messages.repartition(min(num_tasks, num_cores), "msg_id")
            if 1 < num_tasks < 8 * num_cores
            else messages
        )

    def stream(self, name: str) -> DataFrame:
        """Read a topic as a stream of messages."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **{**NO_FILE_AGE_LIMIT_OPTIONS, **self.stream_options}
        )
        # Use a glob so the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


@dataclass(frozen=True)
class KafkaInputs(Inputs):
    """Reads topics from Kafka and all other inputs from ``folder``.

    ``stream_options`` are passed to Spark's Kafka source and must include ``kafka.bootstrap.servers``.
    A new job starts at the earliest offsets unless ``startingOffsets`` is set.
    """

    arrival_order = ("arrival_ms", "msg_id")

    def topic(self, name: str) -> DataFrame:
        kafka_options = {
            key: value
            for key, value in self.stream_options.items()
            if key.startswith("kafka.")
        }
        return from_kafka(
            self.spark.read.load(format="kafka", subscribe=name, **kafka_options)
        )

    def stream(self, name: str) -> DataFrame:
        options = {"startingOffsets": "earliest", **self.stream_options}
        return from_kafka(
            self.spark.readStream.load(format="kafka", subscribe=name, **options)
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. ``msg_id`` is unique and increases within each partition."""
    return df.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS msg_id",
        "unix_millis(timestamp) AS arrival_ms",
        "CAST(key AS string) AS sender",
        "CAST(value AS string) AS payload",
    )
