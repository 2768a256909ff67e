"""Enrich comments with changes to their orders using an interval join."""

from abc import abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import MINUTE_MS, compact_day, time_field
from tillhouse.functions.fields import amount, quote, whole_number
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.time_joins import join_first_within, join_within
from tillhouse.sinks.tables import Table
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.dictionary import lookup_code_name, read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.incremental import read_nearby_history
from tillhouse.streaming.jobs import TableJob

JOIN_WINDOW_MS = MINUTE_MS

_IS_COMMENT = "source_table = 'comment_info'"

_MESSAGE_SCHEMA = """msg_id bigint, info_msg_id bigint, ts_ms bigint, ds string, db string,
    source_table string, server_id string, op string, id bigint, user_id bigint, sku_id bigint,
    spu_id bigint, order_id bigint, nick_name string, appraise string, dic_name string,
    comment_txt string, create_time bigint, info_op string, info_tm_ms bigint, info_user_id string,
    info_province_id string, info_consignee string, info_order_status string, info_trade_body string,
    info_total_amount string"""


def parse_comment_and_order_changes(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse comment and order changes, excluding comment deletes, and add the join key ``order_key``."""
    changes = parse_changes(messages, ["comment_info", "order_info"], fields)
    order_key = f"if({_IS_COMMENT}, image.order_id, id) AS order_key"
    filtered = changes.filter(f"NOT ({_IS_COMMENT} AND op = 'd')")
    return filtered.selectExpr(
        "* EXCEPT (arrival_ms, payload, is_object, ddl, before, after)", order_key
    )


def join_comments_to_orders(
    comment_source: DataFrame,
    order_source: DataFrame,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Interval-join comment changes to order changes using ``join_fn``, nesting the order in the ``info`` struct."""
    orders = order_source.filter(f"NOT {_IS_COMMENT}").drop(
        "source_table", "id", "db", "server_id", "day"
    )
    return join_fn(
        comment_source.filter(_IS_COMMENT),
        orders,
        ["order_key"],
        "info",
        JOIN_WINDOW_MS,
    )


def build_wide_messages(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Serialize each pair to a JSON ``value``: typed comment fields, then all order fields as ``info_*``."""
    enriched = lookup_code_name(
        pairs.selectExpr("*", "image.appraise"),
        dictionary,
        "appraise",
        "dic_name",
        "left",
    )
    id_exprs = [
        f"{whole_number(f'image.{name}')} AS {name}"
        for name in ("user_id", "sku_id", "spu_id", "order_id")
    ]
    comment_json = f"""to_json(struct(
        msg_id, ts_ms, {compact_day("day")} AS ds, db, source_table, server_id, op,
        {whole_number("id")} AS id, {", ".join(id_exprs)}, image.nick_name AS nick_name, appraise,
        coalesce(dic_name, 'N/A') AS dic_name, image.comment_txt AS comment_txt,
        {time_field("image.create_time")} AS create_time,
        info.msg_id AS info_msg_id, info.op AS info_op, info.ts_ms AS info_tm_ms))"""
    order_fields = "array_except(map_keys(info.image), array('msg_id', 'op', 'tm_ms'))"
    order_json = f"to_json(map_from_entries(transform({order_fields}, name -> ('info_' || name, info.image[name]))))"
    return enriched.selectExpr(
        f"trim(TRAILING '}}' FROM {comment_json}) || ',' || substr({order_json}, 2) AS value"
    )


def parse_wide_messages(messages: DataFrame) -> DataFrame:
    """Parse the output of `build_wide_messages` into typed rows, keeping the order fields the warehouse uses."""
    parsed = messages.selectExpr(
        f"inline(array(from_json(value, {quote(_MESSAGE_SCHEMA)})))"
    )
    return parsed.selectExpr(
        "* EXCEPT (info_total_amount)",
        f"{amount('info_total_amount')} AS info_total_amount",
    )


def _define_join_state_table(name: str) -> Table:
    schema = """source_table string, order_key string, id string, op string, db string, server_id string,
        image map<string, string>, ts_ms bigint, msg_id bigint, day date"""
    return Table(name, schema, partition_by="day")


class CommentOrderJoinJob(TableJob):
    """Incrementally join comments to order changes, publishing each pair in the batch where its later side arrives."""

    publishes = "topic"
    join: Callable[..., DataFrame]
    parts: Table
    topic: Table

    @abstractmethod
    def messages(self, pairs: DataFrame) -> DataFrame:
        """Return the rows to publish for ``pairs``."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_changes = self.parts.append(batch, batch_id)
        history = read_nearby_history(
            self.parts, new_changes, batch_id, ["order_key"], JOIN_WINDOW_MS
        )
        pairs = join_comments_to_orders(
            new_changes, union_by_name(new_changes, history), self.join
        )
        if history is not None:
            pairs = union_by_name(
                pairs, join_comments_to_orders(history, new_changes, self.join)
            )
        self.topic.write(self.messages(pairs), batch_id)


class CommentOrderWide(CommentOrderJoinJob):
    """Publish each comment once for every change to its order within one minute, as JSON lines."""

    name = "comment_order_wide"
    publishes = "topic"
    join = staticmethod(join_within)
    parts = _define_join_state_table("dwd_comment_wide_parts")
    topic = Table("dwd_comment_wide", "value string", format="text")

    def source(self) -> DataFrame:
        return parse_comment_and_order_changes(self.inputs.stream(CHANGE_TOPIC))

    def messages(self, pairs: DataFrame) -> DataFrame:
        return build_wide_messages(pairs, read_dictionary(self.inputs))

    def present(self, df: DataFrame) -> DataFrame:
        return parse_wide_messages(df)


class CommentFirstOrderWide(CommentOrderWide):
    """Publish each comment with only its first matching order change per batch.

    Moderation needs only the first match, and the output scales with the number of comments rather than pairs.
    """

    name = "comment_first_order_wide"
    join = staticmethod(join_first_within)
    parts = _define_join_state_table("dwd_comment_first_wide_parts")
    topic = Table("dwd_comment_first_wide", "value string", format="text")


def comment_order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per comment and matching order change within one minute of it."""
    return CommentOrderWide.run_once(spark, data_dir)
