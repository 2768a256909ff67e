"""Keyword search counts in five-second tumbling windows, and top keywords in one-hour sliding windows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import HOUR_MS, compact_day
from tillhouse.operators.lookup import semi_join
from tillhouse.operators.merging import latest, aggregate_by_key, top
from tillhouse.plans.search.keywords import with_keywords
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.app_log import parse_keyword_views
from tillhouse.sources.inputs import LOG_TOPIC
from tillhouse.sources.word_files import parse_lexicon_words
from tillhouse.streaming.incremental import get_time_range_filters
from tillhouse.streaming.jobs import TableJob
from tillhouse.streaming.window_reports import (
    WindowJob,
    WindowReport,
    build_window_columns,
    create_window_report,
)

TREND_WINDOW_MS = HOUR_MS
TOP_KEYWORD_COUNT = 10


def _define_keyword_report(name: str, seconds: int) -> WindowReport:
    metric_types = {"keyword_count": "bigint"}
    return create_window_report(
        name, seconds, metric_types, groups=["keyword"], day_label=compact_day
    )


class KeywordWindow(WindowJob):
    """Count the searches containing each keyword. The lexicon is reloaded for every micro-batch."""

    name = "keyword_window"
    report = _define_keyword_report("dws_keyword", seconds=5)

    def source(self) -> DataFrame:
        views = parse_keyword_views(self.inputs.stream(LOG_TOPIC))
        return views.filter("last_page_id IN ('search', 'home')").selectExpr(
            "ts", "phrase", "1 AS keyword_count"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.report.add(
            with_keywords(batch, parse_lexicon_words(self.inputs.table("word_files"))),
            batch_id,
            "ts",
        )


class TrendingKeywords(KeywordWindow):
    """Maintain the top ten keywords per one-hour window, sliding every ten minutes.

    Searches are pre-aggregated into ten-minute buckets, and only windows affected by a batch are re-ranked.
    """

    name = "trending_keywords"
    publishes = "ranking"
    report = replace(
        _define_keyword_report("dws_trending_keyword_counts", seconds=600),
        format="parquet",
    )
    ranking = KeyedTable(
        "dws_trending_keywords",
        "stt string, edt string, rank_no int, keyword string, keyword_count bigint, revision bigint",
        format="json",
        key=("stt", "rank_no"),
        merge=partial(latest, order=["revision"]),
    )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        updates = self.report.batch(batch_id).selectExpr("*", "window_ms AS ts_ms")
        counts = self._in_each_window(updates)
        if batch_id > 0:
            stored_counts = self.report.read(
                get_time_range_filters(updates, TREND_WINDOW_MS)[0]
            )
            counts = semi_join(
                self._in_each_window(stored_counts), counts, ["start_ms"]
            )
        totals = aggregate_by_key(
            counts, ["start_ms", "keyword"], "sum(keyword_count) AS keyword_count"
        )
        top_keywords = top(
            totals, ["start_ms"], ["keyword_count DESC", "keyword"], TOP_KEYWORD_COUNT
        )
        self.ranking.write(
            top_keywords.selectExpr(
                "*", *build_window_columns("start_ms", TREND_WINDOW_MS)
            ),
            batch_id,
        )

    def _in_each_window(self, counts: DataFrame) -> DataFrame:
        slide_ms = self.report.length_ms
        starts_expr = f"explode(sequence(window_ms - {TREND_WINDOW_MS - slide_ms}, window_ms, {slide_ms})) AS start_ms"
        return counts.selectExpr(starts_expr, "keyword", "keyword_count")

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("revision")

    def outgoing(self, df: DataFrame) -> DataFrame:
        return TableJob.outgoing(self, df)


def keyword_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per keyword and five-second window; this report formats ``cur_date`` as ``yyyyMMdd``."""
    return KeywordWindow.run_once(spark, data_dir)


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per one-hour window, sliding every ten minutes."""
    return TrendingKeywords.run_once(spark, data_dir)
