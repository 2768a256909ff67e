"""Batch writers for Kafka and JDBC databases.

These sinks do not participate in Spark checkpointing, so streaming delivery is at-least-once.
Consumers can deduplicate on the message key or load ID.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

_IDEMPOTENT_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def to_kafka_messages(
    df: DataFrame, topic: str, key: str = "NULL", value: str = "to_json(struct(*))"
) -> DataFrame:
    """Convert rows to Kafka messages. Topic, key and value are SQL expressions, so the topic can vary per row."""
    return df.selectExpr(
        f"{topic} AS topic", f"CAST({key} AS string) AS key", f"{value} AS value"
    )


def send_to_kafka(messages: DataFrame, options: Mapping[str, str]) -> None:
    """Write the output of `to_kafka_messages` to Kafka. ``options`` must include ``kafka.bootstrap.servers``."""
    messages.write.save(
        format="kafka", **(_IDEMPOTENT_PRODUCER_OPTIONS | dict(options))
    )


def append_to_database(df: DataFrame, load_id: int, options: Mapping[str, str]) -> None:
    """Append ``df`` over JDBC with a ``load_id`` column. ``options`` must include ``url`` and ``dbtable``."""
    df.selectExpr("*", f"{load_id}L AS load_id").write.save(
        format="jdbc", mode="append", **options
    )
