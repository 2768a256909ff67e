"""Dictionary-based word matching in text columns.

A small word list is compiled into a single regular expression and applied directly. A larger list
is joined against the substrings of each text instead; both strategies give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, regexp_extract_all

from tillhouse.functions.fields import full_match
from tillhouse.functions.text import literal_pattern
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.operators.sizes import can_broadcast, collect_if_small
from tillhouse.session import materialize

MAX_PATTERN_WORDS = 20_000

_MAX_FLAT_ALTERNATIVES = 8

# Given the longest ``word`` at each ``start`` of a text, select non-overlapping matches from left to right.
LEFTMOST_LONGEST = """aggregate(
    sort_array(collect_list(struct(start, word))),
    struct(0 AS reached, CAST(array() AS array<string>) AS taken),
    (scan, hit) -> if(hit.start < scan.reached, scan, struct(
        hit.start + length(hit.word) AS reached, array_append(scan.taken, hit.word) AS taken))
).taken"""


def build_word_pattern(words_df: DataFrame) -> str | None:
    """Build a regex that matches the longest word at a position, or return None if the list is too large."""
    words = (
        collect_if_small(words_df.select("word"), MAX_PATTERN_WORDS)
        if can_broadcast(words_df)
        else None
    )
    if words is None:
        return None
    # In descending order a word comes before its own prefixes, so the first match is the longest.
    return _build_alternation(sorted(words, reverse=True)) if words else "(?!)"


def _build_alternation(words: Sequence[str]) -> str:
    """Build a regex alternation, bisected by first character to limit the alternatives tried per position."""
    if len(words) <= _MAX_FLAT_ALTERNATIVES or words[0][0] == words[-1][0]:
        return "|".join(map(literal_pattern, words))
    middle = len(words) // 2
    return "|".join(
        f"(?=[{literal_pattern(half[-1][0])}-{literal_pattern(half[0][0])}])(?:{_build_alternation(half)})"
        for half in (words[:middle], words[middle:])
    )


def get_word_lengths(words_df: DataFrame) -> list[int]:
    return [row[0] for row in words_df.selectExpr("length(word)").distinct().collect()]


def find_word_occurrences(texts_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Return one row per word occurrence in the ``text`` column, including overlapping matches.

    ``text`` is replaced by ``word`` and ``start``, its zero-based character offset.
    """
    passthrough_cols = [name for name in texts_df.columns if name != "text"]
    substrings_df = (
        texts_df.selectExpr(*passthrough_cols, "split(text, '') AS characters")
        .selectExpr("*", "explode(sequence(0, size(characters) - 1, 1)) AS start")
        .withColumn(
            "width", explode(lit(get_word_lengths(words_df)).cast("array<int>"))
        )
        .filter("start + width <= size(characters)")
        .selectExpr(
            *passthrough_cols,
            "start",
            "array_join(slice(characters, start + 1, width), '') AS word",
        )
    )
    return join_dimension(substrings_df, words_df, ["word"], "left_semi")


def extract_longest_matches(
    df: DataFrame,
    text_expr: str,
    words_df: DataFrame,
    output_col: str,
    single_characters: str | None = None,
) -> DataFrame:
    """Add ``output_col``, an array of the non-overlapping, leftmost-longest word matches in ``text_expr``.

    Where no word matches, fall back to one character from the regex class ``single_characters``.
    Null text yields an empty array.
    """
    pattern = build_word_pattern(words_df)
    if pattern is None:
        matches_df = _extract_matches_by_join(
            df, text_expr, words_df, output_col, single_characters
        )
    else:
        pattern += f"|[{single_characters}]" if single_characters else ""
        matches_df = df.withColumn(
            output_col, regexp_extract_all(expr(text_expr), lit(pattern), 0)
        )
    return matches_df.withColumn(output_col, expr(f"coalesce({output_col}, array())"))


def _extract_matches_by_join(
    df: DataFrame,
    text_expr: str,
    words_df: DataFrame,
    output_col: str,
    single_characters: str | None,
) -> DataFrame:
    df = materialize(df.selectExpr("*", f"unhex(sha2({text_expr}, 256)) AS text_id"))
    texts_df = (
        df.selectExpr("text_id", f"{text_expr} AS text").filter("text <> ''").distinct()
    )
    char_matches_df = None
    if single_characters:
        chars_df = texts_df.selectExpr(
            "text_id", "posexplode(split(text, '')) AS (start, word)"
        )
        char_matches_df = chars_df.filter(full_match("word", f"[{single_characters}]"))
    # Matches at the same position are prefixes of one another, so max(word) is the longest.
    candidates_df = union_by_name(
        find_word_occurrences(texts_df, words_df), char_matches_df
    )
    longest_df = aggregate_by_key(
        candidates_df, ["text_id", "start"], "max(word) AS word"
    )
    matches_df = aggregate_by_key(
        longest_df, ["text_id"], f"{LEFTMOST_LONGEST} AS {output_col}"
    )
    return join_dimension(df, matches_df, ["text_id"]).drop("text_id")
