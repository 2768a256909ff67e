"""Readers for the banned-word lists and search lexicon stored as text files in a bucket."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import full_match
from tillhouse.functions.text import HAN, strip

BANNED_SUFFIX = ".txt"
LEXICON_SUFFIX = ".dic"


def read_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row with ``object_name`` and ``body``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS object_name", "value AS body")


def _parse_entries(files_df: DataFrame, suffix: str, separator: str) -> DataFrame:
    return (
        files_df.filter(f"endswith(object_name, '{suffix}')")
        .selectExpr(f"explode(split(body, r'{separator}')) AS entry")
        .selectExpr(f"{strip('entry')} AS word")
        .filter("word <> ''")
    )


def parse_banned_entries(files_df: DataFrame) -> DataFrame:
    """Return all banned-word entries, including duplicates. Entries are delimited by CRLF or commas."""
    return _parse_entries(files_df, BANNED_SUFFIX, r"\r\n|,")


def parse_banned_words(files_df: DataFrame) -> DataFrame:
    """Return the distinct banned words."""
    return parse_banned_entries(files_df).distinct()


def parse_lexicon_words(files_df: DataFrame) -> DataFrame:
    """Return the distinct lexicon words that consist entirely of Chinese characters."""
    return (
        _parse_entries(files_df, LEXICON_SUFFIX, r"[\r\n]")
        .filter(full_match("word", f"[{HAN}]+"))
        .distinct()
    )
