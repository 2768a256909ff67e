"""The comment fact table: buyer comments and their ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merging import latest
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.changes import CHANGE_ORDER, parse_changes
from tillhouse.sources.dictionary import lookup_code_name, read_dictionary
from tillhouse.sources.inputs import CHANGE_TOPIC
from tillhouse.streaming.jobs import TableJob


def parse_rated_comments(messages_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Parse comment CDC events and look up their rating names, dropping deletes and unknown rating codes."""
    fields = ["user_id", "sku_id", "appraise", "comment_txt"]
    changes_df = parse_changes(messages_df, ["comment_info"], fields).filter(
        "op <> 'd'"
    )
    comments_df = changes_df.selectExpr(
        "id", *(f"image.{name}" for name in fields), "op", *CHANGE_ORDER
    )
    return lookup_code_name(comments_df, dictionary_df, "appraise", "appraise_name")


class CommentFact(TableJob):
    """Upsert the latest rated version of each comment. The code dictionary is reloaded for each micro-batch."""

    name = "comment_fact"
    publishes = "comments"
    comments = KeyedTable(
        "dwd_comment",
        """id string, user_id string, sku_id string, appraise string, appraise_name string,
        comment_txt string, op string, ts_ms bigint, msg_id bigint""",
        key=("id",),
        merge=partial(latest, order=CHANGE_ORDER),
    )

    def source(self) -> DataFrame:
        return self.inputs.stream(CHANGE_TOPIC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.comments.upsert(
            parse_rated_comments(batch_df, read_dictionary(self.inputs)), batch_id
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("msg_id")


def comment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment fact job once and return one row per comment, with its rating name."""
    return CommentFact.run_once(spark, data_dir)
