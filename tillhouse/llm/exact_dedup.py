"""Exact deduplication by progressive candidate filtering, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    lower_ascii,
    read_table,
    flatten_row_struct,
    sanitize_text,
)
from tillhouse.llm.key_filter import BLOOM_FILTER_WORDS, flag_bloom_matches
from tillhouse.operators.salting import salted_join
from tillhouse.session import store

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    prefix_chars: int = 256,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Group the documents whose texts are equal after lower-casing A to Z; the largest id of a group stays.

    Returns for each row its ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.
    No text is ever shuffled, and every grouping is reduced in each task first.

    A null text is empty, and empty texts form one group. Texts of any length are compared whole.
    Repeated rows each count in ``group_size`` and get the same verdict. A null id never wins over a real
    one; where a group has no other, ``keep_id`` is null and its rows are kept. An empty table gives no rows.
    Other columns are ignored, and a carried one with the name of a result column is replaced by it.
    """
    digests = store(hash_duplicate_candidates(docs, carry, prefix_chars, filter_words))
    candidates = digests.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = store(groups.filter("group_size > 1"))
    matched = salted_join(
        candidates,
        duplicate_groups,
        ["digest"],
        "doc_id",
        "left",
        counted_in="group_size",
    )
    all_docs = matched.unionByName(
        digests.filter("digest IS NULL"), allowMissingColumns=True
    )
    results = all_docs.selectExpr(
        "row",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
    )
    return flatten_row_struct(results, "keep_id", "group_size", "kept")


def hash_duplicate_candidates(
    docs: DataFrame, carry: Sequence[str], prefix_chars: int, filter_words: int
) -> DataFrame:
    """Return each document with the ``digest`` of its full text, or null if a cheaper key proves it is unique.

    Candidates are narrowed by length and then by prefix hash. Only documents that collide on both are
    re-read, normalised and hashed in full. Candidate keys are passed between stages in a fixed-size Bloom
    filter; a false positive only costs an unnecessary hash.
    """
    text = sanitize_text()
    keyed = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        struct("doc_id", *carry).alias("row"),
        text.alias("text"),
        octet_length(text).alias("length"),
        xxhash64(lower_ascii(substring(text, 1, prefix_chars))).alias("prefix_hash"),
    )
    blocking_keys = store(keyed.select("length", "prefix_hash"))
    same_length = flag_bloom_matches(
        blocking_keys,
        _find_duplicate_keys(blocking_keys, "length"),
        ["length"],
        filter_words,
    ).filter("maybe_listed")
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix_hash")
    flagged = flag_bloom_matches(
        keyed, same_prefix, ["length", "prefix_hash"], filter_words
    )
    digest = when(col("maybe_listed"), unhex(sha2(lower_ascii(col("text")), 256)))
    return flagged.select("doc_id", "row", digest.alias("digest"))


def _find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).count().filter("count > 1")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its group's retained id and size, and the SHA-256 of its normalised text."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", sha2(lower_ascii(sanitize_text()), 256)
    )
    results = find_exact_duplicates(docs, carry=["text_sha256"])
    return results.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
