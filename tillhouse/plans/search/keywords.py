"""Tokenization of mixed-script search phrases.

Each run of ASCII letters and digits becomes one lowercase token. Chinese is written without spaces, so it
is segmented by forward maximum matching against the lexicon, falling back to single characters.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import full_match, quote
from tillhouse.functions.text import HAN
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.word_matching import (
    LEFTMOST_LONGEST,
    extract_longest_matches,
    get_word_lengths,
    build_word_pattern,
)
from tillhouse.session import store
from tillhouse.sources.app_log import parse_keyword_views
from tillhouse.sources.inputs import LOG_TOPIC, Inputs
from tillhouse.sources.word_files import parse_lexicon_words

_ASCII_WORDS = f"regexp_extract_all(translate(phrase, '{ascii_uppercase}', '{ascii_lowercase}'), '[a-z0-9]+', 0)"


def _explode_keywords(chinese_words_expr: str) -> str:
    return f"explode(array_distinct({_ASCII_WORDS} || {chinese_words_expr})) AS keyword"


def with_keywords(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize each row's ``phrase`` and explode it into one row per distinct ``keyword``."""
    tokenized = extract_longest_matches(
        df, "phrase", lexicon, "chinese_words", single_characters=HAN
    )
    return tokenized.selectExpr(*df.columns, _explode_keywords("chinese_words"))


def register_keyword_splitter(lexicon: DataFrame, name: str = "split_keywords") -> None:
    """Offer the splitter to SQL: ``SELECT keyword FROM searches, LATERAL split_keywords(phrase)``.

    A small lexicon is compiled into the function. A larger one becomes the view ``<name>_lexicon``,
    which the function joins with the substrings of the phrases.
    """
    if pattern := build_word_pattern(lexicon):
        body = "SELECT " + _explode_keywords(
            f"regexp_extract_all(phrase, {quote(f'{pattern}|[{HAN}]')}, 0)"
        )
    else:
        stored_lexicon = store(lexicon.select("word"))
        stored_lexicon.createOrReplaceTempView(f"{name}_lexicon")
        lengths = ", ".join(map(str, {1, *get_word_lengths(stored_lexicon)}))
        substrings = f"""flatten(transform(sequence(0, length(phrase)), start ->
            transform(array({lengths}), width -> struct(start AS start, substr(phrase, start + 1, width) AS word))))"""
        body = f"""SELECT keyword FROM explode(array_distinct({_ASCII_WORDS})) AS ascii(keyword)
            UNION ALL
            SELECT explode(array_distinct(taken)) FROM (
                SELECT {LEFTMOST_LONGEST} AS taken FROM (
                    SELECT start, max(found.word) AS word
                    FROM inline({substrings}) AS found LEFT JOIN {name}_lexicon AS known ON found.word = known.word
                    WHERE known.word IS NOT NULL OR {full_match("found.word", f"[{HAN}]")}
                    GROUP BY start))"""
    lexicon.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(phrase string) RETURNS TABLE (keyword string) RETURN {body}"
    )


def count_search_phrases(inputs: Inputs) -> DataFrame:
    """Count page views per distinct search ``phrase``, as ``search_ct``."""
    return aggregate_by_key(
        parse_keyword_views(inputs.topic(LOG_TOPIC)),
        ["phrase"],
        "count(*) AS search_ct",
    )


def search_keyword_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search phrase and distinct keyword, and register the ``split_keywords`` SQL function."""
    inputs = Inputs(spark, data_dir)
    lexicon = parse_lexicon_words(inputs.table("word_files"))
    register_keyword_splitter(lexicon)
    return with_keywords(count_search_phrases(inputs), lexicon).select(
        "phrase", "keyword", "search_ct"
    )
