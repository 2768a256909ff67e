"""Search phrase segmentation with ambiguity resolution.

Forward maximum matching fails on overlapping lexicon words because it may consume the first
character of the next word. This module instead ranks all segmentations of a run of Chinese text by
fewest out-of-vocabulary (OOV) characters, then fewest tokens, then highest search frequency.
A number and its unit form one token, and full-width letters and digits are normalized to ASCII.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf

from tillhouse.functions.fields import quote
from tillhouse.functions.text import HAN
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.sizes import collect_if_small
from tillhouse.operators.word_matching import find_word_occurrences
from tillhouse.plans.search.keywords import count_search_phrases
from tillhouse.session import SettingsError, materialize
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.word_files import parse_lexicon_words

# Chinese numerals, and the units and measure words that follow a number in product searches.
NUMERALS = "零一二两三四五六七八九十百千万亿半"
DEFAULT_UNITS = """
    吨 公斤 千克 斤 克 毫克 升 毫升 公里 米 厘米 毫米 英寸 寸 平方 平方米 瓦 千瓦 伏 匹 毫安 毫安时 核 元 块 折
    个 件 双 只 条 台 套 盒 包 袋 瓶 罐 箱 片 粒 支 张 本 卷 桶 层 门 人 码 岁 代 年 个月 天 小时 分钟
    tb gb mb kg g mg ml l km cm mm m inch kw w v mah hz
""".split()
# Cap the number of units because they are compiled into a single regex.
MAX_UNITS = 5_000

_NUMBER = r"[0-9]++(?:\.[0-9]++)?+"
# An integer, decimal, Chinese or mixed numeral, such as 12, 1.5, 一点五 or 4万5千.
_NUMERAL = f"(?:{_NUMBER}|[{NUMERALS}](?:点(?=[{NUMERALS}]))?){{1,24}}"
_ASCII_TOKEN = re.compile(f"{_NUMBER}|[a-z]+")

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(char) + 0xFEE0) for char in _ASCII)


def _build_unit_pattern(units: Iterable[str]) -> str:
    """Build a regex matching any unit, longest first. A Latin-letter unit must end at a word boundary."""
    sorted_units = sorted(units, key=lambda unit: (-len(unit), unit))
    return f"(?:{'|'.join(unit + '(?![a-z0-9])' * unit[-1].isascii() for unit in sorted_units) or '(?!)'})"


def find_best_segmentation(
    text: str,
    word_matches: Iterable[tuple[int, str, int]],
    quantity_pattern: re.Pattern | None = None,
) -> list[str]:
    """Segment a run of Chinese text and quantities, given its lexicon matches as (start, word, search count)."""
    tokens_by_start = defaultdict(list)
    for start, word, search_count in sorted(word_matches):
        tokens_by_start[start].append((word, 0, math.log1p(search_count)))
    for start in range(len(text) if quantity_pattern else 0):
        # Also try shorter units, since the suffix of a longer unit may start the next word.
        end = len(text)
        while quantity_match := quantity_pattern.match(text, start, end):
            tokens_by_start[start].append((quantity_match[0], 0, 0.0))
            end = start if quantity_match[0][-1].isascii() else quantity_match.end() - 1

    # best[i] holds the cost and first token of the optimal segmentation of text[i:].
    best = {len(text): ((0, 0, 0.0), "")}
    for start in reversed(range(len(text))):
        fallback = (
            (ascii_match[0], 0, 0.0)
            if (ascii_match := _ASCII_TOKEN.match(text, start))
            else (text[start], 1, 0.0)
        )
        candidates = []
        for token, oov_count, weight in (*tokens_by_start[start], fallback):
            suffix_oov_count, suffix_token_count, suffix_rarity = best[
                start + len(token)
            ][0]
            candidates.append(
                (
                    (
                        oov_count + suffix_oov_count,
                        suffix_token_count + 1,
                        suffix_rarity - weight,
                    ),
                    token,
                )
            )
        best[start] = min(
            candidates, key=lambda candidate: (candidate[0], -len(candidate[1]))
        )

    tokens, start = [], 0
    while start < len(text):
        tokens.append(best[start][1])
        start += len(tokens[-1])
    return tokens


def segment_phrases(
    phrases: DataFrame, lexicon: DataFrame, units: Iterable[str] = DEFAULT_UNITS
) -> DataFrame:
    """Split each distinct ``phrase`` into ordered words, using ``search_ct`` to compute word frequencies.

    ``units`` (Chinese characters or case-insensitive ASCII letters) merge with the preceding numeral, ignoring spaces.
    """
    unit_pattern = _build_unit_pattern(
        {unit.lower() for unit in units if re.fullmatch(f"[{HAN}A-Za-z]+", unit)}
    )
    quantity_pattern = re.compile(_NUMERAL + unit_pattern)

    @pandas_udf("array<string>")
    def segment_udf(texts: pd.Series, occurrences: pd.Series) -> pd.Series:
        word_matches = (
            [] if matches is None else [tuple(match.values()) for match in matches]
            for matches in occurrences
        )
        return pd.Series(
            [
                find_best_segmentation(text, matches, quantity_pattern)
                for text, matches in zip(texts, word_matches)
            ],
            dtype=object,
        )

    normalized_expr = f"lower(translate(phrase, {quote(_FULL_WIDTH + chr(0x3000))}, {quote(_ASCII + ' ')}))"
    chunk_pattern = quote(
        f"(?:{_NUMERAL} *+{unit_pattern}|[{HAN}])++|{_NUMBER}(?![a-z])|[a-z0-9]++"
    )
    raw_chunks = phrases.selectExpr(
        "*",
        f"posexplode(regexp_extract_all({normalized_expr}, {chunk_pattern}, 0)) AS (place, text)",
    )
    chunks = materialize(raw_chunks.withColumn("text", expr("replace(text, ' ')")))
    chunks = chunks.selectExpr("*", "unhex(sha2(text, 256)) AS run_id")
    chinese_runs = aggregate_by_key(
        chunks.where(f"text RLIKE '[{HAN}]'"),
        ["run_id", "text"],
        "sum(search_ct) AS search_ct",
    )

    occurrences = materialize(find_word_occurrences(chinese_runs, lexicon))
    weighted_occurrences = join_dimension(
        occurrences,
        aggregate_by_key(occurrences, ["word"], "sum(search_ct) AS searches"),
        ["word"],
    )
    occurrences_by_run = aggregate_by_key(
        weighted_occurrences,
        ["run_id"],
        "collect_list(struct(start, word, searches)) AS found",
    )
    segmented_runs = chinese_runs.join(occurrences_by_run, "run_id", "left").select(
        "run_id", segment_udf("text", "found").alias("words")
    )

    words_expr = "coalesce(words, array(text)) AS words"
    ordered_words_expr = (
        f"flatten(sort_array(collect_list(struct(place, {words_expr}))).words) AS words"
    )
    segmented_phrases = aggregate_by_key(
        join_dimension(chunks, segmented_runs, ["run_id"]),
        ["phrase", "search_ct"],
        ordered_words_expr,
    )
    return segmented_phrases.selectExpr(
        "*", "posexplode(words) AS (place, keyword)"
    ).selectExpr("phrase", "place + 1 AS pos", "keyword", "search_ct")


def search_ambiguity_segmentation(
    spark: SparkSession, data_dir: str, units: Iterable[str] = DEFAULT_UNITS
) -> DataFrame:
    """Segment each app search phrase into ordered words, resolving overlapping lexicon matches."""
    inputs = Inputs(spark, data_dir)
    return segment_phrases(
        count_search_phrases(inputs),
        parse_lexicon_words(inputs.table("word_files")),
        units,
    )


def search_box_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each web search box phrase into ordered words, using the units in ``unit_words``."""
    inputs = Inputs(spark, data_dir)
    units = collect_if_small(inputs.table("unit_words").dropna(), MAX_UNITS)
    if units is None:
        raise SettingsError(f"unit_words may hold at most {MAX_UNITS} units")
    phrases = aggregate_by_key(
        inputs.table("search_box"), ["phrase"], "count(*) AS search_ct"
    )
    return segment_phrases(
        phrases, parse_lexicon_words(inputs.table("word_files")), units
    )
