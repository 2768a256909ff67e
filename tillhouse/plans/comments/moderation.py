"""Grade comments against the banned-word list and report users with violations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_local_date
from tillhouse.functions.fields import whole_number
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import earliest, aggregate_by_key
from tillhouse.operators.time_joins import join_first_within
from tillhouse.operators.word_matching import extract_longest_matches
from tillhouse.plans.comments import widening
from tillhouse.session import materialize
from tillhouse.sinks.tables import KeyedTable, WarehouseLocation, SnapshotTable
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs
from tillhouse.sources.word_files import parse_banned_words
from tillhouse.streaming.incremental import upsert_superseding_rows
from tillhouse.streaming.jobs import TableJob, Warehouse

_COMMENT_KEY = ("day", "order_id", "ts_ms")
_PAIR_ORDER = ("msg_id", "info_msg_id")

BLACKLIST = SnapshotTable(
    "ads_user_blacklist",
    """user_id bigint, consignee string, comment_ct bigint, p0_ct bigint, p1_ct bigint, worst_grade string,
    first_ts_ms bigint, last_ts_ms bigint""",
)


def grade_comments(comments_df: DataFrame, banned_words_df: DataFrame) -> DataFrame:
    """Grade ``msg`` as P0 if its last comma-separated segment is a banned word, else P1 if it contains one.

    ``violation_msg`` lists the matched words. Only P0 sets ``is_violation``.
    """
    last_segment_df = comments_df.selectExpr(
        "*", "substring_index(trim(TRAILING ',' FROM msg), ',', -1) AS word"
    )
    flagged_df = join_dimension(
        last_segment_df,
        banned_words_df.selectExpr("word", "true AS is_listed"),
        ["word"],
    )
    return extract_longest_matches(
        flagged_df, "if(is_listed, NULL, msg)", banned_words_df, "hits"
    ).selectExpr(
        *comments_df.columns,
        "if(is_listed, 1, 0) AS is_violation",
        "CASE WHEN is_listed THEN 'P0' WHEN size(hits) > 0 THEN 'P1' ELSE '' END AS violation_grade",
        "if(is_listed, word, array_join(hits, ', ')) AS violation_msg",
    )


def aggregate_user_violations(graded_df: DataFrame) -> DataFrame:
    """Return users with at least one P0 or P1 comment, with their counts and most severe grade."""
    violation_filter = "FILTER (WHERE violation_grade <> '')"
    users_df = aggregate_by_key(
        graded_df.filter("user_id IS NOT NULL"),
        ["user_id"],
        f"max_by(consignee, struct(ts_ms, order_id)) {violation_filter} AS consignee",
        "count(*) AS comment_ct",
        "count_if(violation_grade = 'P0') AS p0_ct",
        "count_if(violation_grade = 'P1') AS p1_ct",
        f"min(violation_grade) {violation_filter} AS worst_grade",
        f"min(ts_ms) {violation_filter} AS first_ts_ms",
        f"max(ts_ms) {violation_filter} AS last_ts_ms",
    )
    return users_df.filter("worst_grade IS NOT NULL")


def _define_moderation_table(name: str, file_format: str) -> KeyedTable:
    return KeyedTable(
        name,
        """order_id bigint, ts_ms bigint, user_id bigint, consignee string, ds string, msg string,
        is_violation int, violation_grade string, violation_msg string, msg_id bigint, info_msg_id bigint,
        revision bigint, day date""",
        format=file_format,
        partition_by="day",
        key=_COMMENT_KEY,
        merge=partial(earliest, order=[*_PAIR_ORDER, "revision"]),
    )


class CommentModeration(TableJob):
    """Deduplicate and grade enriched comments, publish them as JSON, and load that topic into a report table.

    Set ``from_all_pairs`` to read the full wide topic, which is useful if the warehouse already maintains it.
    """

    name = "comment_moderation"
    publishes = "report"
    public_key = ("order_id", "ts_ms")
    topic = _define_moderation_table("dwd_comment_graded", "json")
    report = _define_moderation_table("ads_comment_moderation", "parquet")

    def __init__(self, warehouse: Warehouse, from_all_pairs: bool = False) -> None:
        super().__init__(warehouse)
        self.widened = (
            widening.CommentOrderWide
            if from_all_pairs
            else widening.CommentFirstOrderWide
        )(warehouse)

    def upstream(self) -> list[widening.CommentOrderWide]:
        return [self.widened]

    def source(self) -> DataFrame:
        return widening.parse_wide_messages(self.widened.topic.stream()).selectExpr(
            f"{to_local_date('ts_ms')} AS day",
            "order_id",
            "ts_ms",
            "user_id",
            "info_consignee AS consignee",
            "ds",
            "comment_txt AS msg",
            *_PAIR_ORDER,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        banned_words_df = parse_banned_words(self.inputs.table("word_files"))
        upsert_superseding_rows(
            self.topic,
            grade_comments(
                earliest(batch_df, _COMMENT_KEY, _PAIR_ORDER), banned_words_df
            ),
            batch_id,
        )
        self.report.write(self.topic.batch(batch_id), batch_id)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop(*_PAIR_ORDER, "revision", "day")


def comment_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moderation job once and return one graded row per order and comment timestamp."""
    return CommentModeration.run_once(spark, data_dir)


def user_blacklist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of users whose comments contain banned words."""
    inputs = Inputs(spark, data_dir)
    fields = ["order_id", "user_id", "comment_txt", "consignee"]
    changes_df = materialize(
        widening.parse_comment_and_order_changes(inputs.topic(CHANGE_TOPIC), fields)
    )
    joined_df = widening.join_comments_to_orders(
        changes_df, changes_df, join_first_within
    ).selectExpr(
        "day",
        f"{whole_number('order_key')} AS order_id",
        "ts_ms",
        f"{whole_number('image.user_id')} AS user_id",
        "info.image.consignee",
        "image.comment_txt AS msg",
        "msg_id",
        "info.msg_id AS info_msg_id",
    )
    graded_df = grade_comments(
        earliest(joined_df, _COMMENT_KEY, _PAIR_ORDER),
        parse_banned_words(inputs.table("word_files")),
    )
    return BLACKLIST.at(WarehouseLocation.or_scratch(spark, output)).replace(
        aggregate_user_violations(graded_df)
    )
