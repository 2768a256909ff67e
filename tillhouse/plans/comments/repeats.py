"""Approximate deduplication of comment-order pairs using Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import DAY_MS, period_index
from tillhouse.functions.fields import whole_number
from tillhouse.operators.time_joins import join_first_within
from tillhouse.plans.comments.widening import (
    CommentOrderJoinJob,
    parse_comment_and_order_changes,
)
from tillhouse.sinks.tables import Table
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.bloom_dedup import deduplicate_with_bloom_filter
from tillhouse.streaming.jobs import FileSinkJob, Warehouse

_PAIR_SCHEMA = "order_id bigint, ts_ms bigint, msg_id bigint, info_msg_id bigint"
_MIN_SHARDS = 8
_KEYS_PER_SHARD = 250_000


class CommentPairIds(CommentOrderJoinJob):
    """Publish the message IDs of each comment and a matching order change."""

    name = "comment_pair_ids"
    join = staticmethod(join_first_within)
    parts = Table(
        "dwd_comment_pair_id_parts",
        "source_table string, order_key string, ts_ms bigint, msg_id bigint, day date",
        partition_by="day",
    )
    topic = Table("dwd_comment_pair_ids", _PAIR_SCHEMA)

    def source(self) -> DataFrame:
        return parse_comment_and_order_changes(
            self.inputs.stream(CHANGE_TOPIC), ["order_id"]
        ).selectExpr(*self.parts.columns)

    def messages(self, pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            "*",
            f"{whole_number('order_key')} AS order_id",
            "info.msg_id AS info_msg_id",
        )


class ApproximateCommentDedup(FileSinkJob):
    """Deduplicate pairs by order ID and comment timestamp, with a false positive rate of at most ``loss_rate``.

    A false positive drops a unique pair. ``expected_keys`` sets the initial Bloom filter capacity per day, which
    grows as needed. On the first run it also fixes the number of ``shards`` per day, unless set explicitly.
    """

    name = "comment_dedup_approx"
    folder_name = "dwd_comment_pair_ids_distinct"
    schema = _PAIR_SCHEMA

    def __init__(
        self,
        warehouse: Warehouse,
        expected_keys: int = 100_000,
        loss_rate: float = 0.01,
        shards: int | None = None,
    ) -> None:
        super().__init__(warehouse)
        self.memory = {"expected_keys": expected_keys, "loss_rate": loss_rate}
        self.shards = shards or max(_MIN_SHARDS, expected_keys // _KEYS_PER_SHARD)

    def upstream(self) -> list[CommentPairIds]:
        return [CommentPairIds(self.house)]

    def rows(self) -> DataFrame:
        pairs = CommentPairIds(self.house).topic.stream()
        day_index = period_index("ts_ms", DAY_MS)
        shards = int(self.first_choice("shards", self.shards))
        return deduplicate_with_bloom_filter(
            pairs, ["order_id", "ts_ms"], day_index, shards=shards, **self.memory
        )


def comment_dedup_approx(
    spark: SparkSession,
    data_dir: str,
    expected_keys: int = 100_000,
    loss_rate: float = 0.01,
) -> DataFrame:
    """Return at most one comment-order pair per order ID and comment timestamp; duplicates are always dropped."""
    return ApproximateCommentDedup.run_once(
        spark, data_dir, expected_keys=expected_keys, loss_rate=loss_rate
    )
