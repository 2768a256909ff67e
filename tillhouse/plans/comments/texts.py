"""Banned-word loading, text validation and moderation test data for current comments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import is_allowed, is_blank, is_empty, upper_first
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.operators.timeline import add_row_number
from tillhouse.operators.word_matching import extract_longest_matches
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.changes import live_rows
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs
from tillhouse.sources.word_files import (
    BANNED_SUFFIX,
    parse_banned_entries,
    parse_banned_words,
    read_bucket,
)

logger = logging.getLogger(__name__)

BANNED_WORDS = SnapshotTable("dim_banned_words", "word string")
LOAD_COUNTS = SnapshotTable(
    "dim_banned_words_load", "file_ct bigint, entry_ct bigint, word_ct bigint"
)

_SAMPLING_RESOLUTION = 1_000_000


def live_comments(inputs: Inputs, *fields: str) -> DataFrame:
    """Return the current comments with ``comment_id``, ``comment_txt`` and any additional ``fields``."""
    comments = live_rows(
        inputs.topic(CHANGE_TOPIC), ["comment_info"], ["comment_txt", *fields]
    )
    return comments.selectExpr("id AS comment_id", "comment_txt", *fields)


def word_list_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Overwrite and return the banned-word table, recording load counts in ``dim_banned_words_load``.

    If ``bucket`` is set, load files from that directory instead of the ``word_files`` table.
    """
    word_files = (
        read_bucket(spark, bucket)
        if bucket
        else Inputs(spark, data_dir).table("word_files")
    )
    location = WarehouseLocation.or_scratch(spark, output)
    words = BANNED_WORDS.at(location).replace(parse_banned_words(word_files))
    count_markers = union_by_name(
        word_files.filter(f"endswith(object_name, '{BANNED_SUFFIX}')").selectExpr(
            "1 AS file_ct"
        ),
        parse_banned_entries(word_files).selectExpr("1 AS entry_ct"),
        words.selectExpr("1 AS word_ct"),
    )
    counts = LOAD_COUNTS.at(location).replace(
        aggregate_by_key(
            count_markers, [], *(f"count({c}) AS {c}" for c in count_markers.columns)
        )
    )
    logger.info(
        "loaded %d files with %d entries and %d distinct words", *counts.first()
    )
    return words


def comment_word_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split comments on commas and flag the segments that exactly match a banned word."""
    inputs = Inputs(spark, data_dir)
    segments = live_comments(inputs).selectExpr(
        "comment_id", "posexplode(split(comment_txt, ',')) AS (place, segment)"
    )
    banned_words = parse_banned_words(inputs.table("word_files")).selectExpr(
        "word AS segment", "word"
    )
    return join_dimension(
        segments.filter("segment <> ''"), banned_words, ["segment"]
    ).selectExpr(
        "comment_id", "place + 1 AS pos", "segment", "word IS NOT NULL AS is_listed"
    )


def banned_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per banned word in the current comments to identify unused or overly broad entries."""
    inputs = Inputs(spark, data_dir)
    words = parse_banned_words(inputs.table("word_files"))
    matches = extract_longest_matches(
        live_comments(inputs, "user_id"), "comment_txt", words, "hits"
    )
    return aggregate_by_key(
        union_by_name(
            matches.selectExpr("comment_id", "user_id", "explode(hits) AS word"), words
        ),
        ["word"],
        "count(comment_id) AS hit_ct",
        "count(DISTINCT comment_id) AS comment_ct",
        "count(DISTINCT user_id) AS user_ct",
    )


def comment_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's empty, blank and allowed-character flags, along with its length and display text."""
    return live_comments(Inputs(spark, data_dir)).selectExpr(
        "comment_id",
        f"{is_empty('comment_txt')} AS is_empty",
        f"{is_blank('comment_txt')} AS is_blank",
        f"{is_allowed('comment_txt')} AS is_allowed",
        "length(comment_txt) AS char_ct",
        f"{upper_first('comment_txt')} AS display_txt",
    )


def comment_word_injection(
    spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Append a random banned word to a fraction (``share``) of the comments to test the moderation job.

    Sampling and word selection both hash the seed and comment ID, so results do not depend on partitioning.
    """
    inputs = Inputs(spark, data_dir)
    words = parse_banned_words(inputs.table("word_files"))
    is_sampled = f"pmod(xxhash64({seed}, 'choice', comment_id), {_SAMPLING_RESOLUTION}) < {share * _SAMPLING_RESOLUTION}"
    word_rank = (
        f"pmod(xxhash64({seed}, 'word', comment_id), {max(words.count(), 1)}) + 1"
    )
    comments = live_comments(inputs).filter("comment_txt IS NOT NULL")
    with_word_rank = comments.selectExpr(
        "*", f"if({is_sampled}, {word_rank}, NULL) AS rank_no"
    )
    return join_dimension(
        with_word_rank, add_row_number(words, [], ["word"]), ["rank_no"]
    ).selectExpr(
        "comment_id",
        "comment_txt",
        "word",
        "concat_ws(',', comment_txt, word) AS new_txt",
    )
