"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages but the last only filter rows, preserving the input schema and values. Nulls in columns other than
``text`` and ``doc_id`` have no effect, very long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, struct

from tillhouse.llm.corpus import read_table, flatten_row_struct
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.key_filter import flag_bloom_matches
from tillhouse.llm.language_id import fit_language_identifier
from tillhouse.llm.minhash_dedup import find_near_duplicates
from tillhouse.llm.packing import build_packing_plan
from tillhouse.llm.toxicity import THRESHOLD, fit_toxicity
from tillhouse.session import store

# Keep a document if its top language is at least as probable as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() < THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or do not confidently match a language in the ``lang`` column.

    If no document has a ``lang``, there are no training labels and all documents are kept.
    """
    model = fit_language_identifier(docs)
    if not model.languages:
        return docs
    return docs.filter(model.identify()["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep that of the largest id, once. Null and empty texts are equal; rows without an id go."""
    return _filter_retained_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the smallest id, once. Null and blank texts stay; rows without an id go."""
    return _filter_retained_docs(docs, find_near_duplicates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 2048-token sequences. A null or empty text yields only the end-of-text token."""
    return build_packing_plan(docs)


def _filter_retained_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents retained by deduplication.

    Only potentially affected rows are joined, so most texts are never shuffled. Each ID identifies one document:
    if any row with that ID is marked as kept, the row with the lexicographically greatest text is returned.
    """
    id_stats = dedup_results.groupBy(col("doc_id").cast("long").alias("id")).agg(
        bool_or("kept"), count("*")
    )
    affected_ids = store(
        id_stats.toDF("id", "kept", "rows").filter("NOT kept OR rows > 1")
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    ).dropna(subset="id")
    flagged = flag_bloom_matches(keyed_docs, affected_ids, ["id"])
    retained = flagged.filter("maybe_listed").join(
        affected_ids.filter("NOT kept"), "id", "left_anti"
    )
    deduplicated = retained.groupBy("id").agg(
        expr("max_by(row, coalesce(row.text, '')) AS row")
    )
    return flatten_row_struct(
        flagged.filter("NOT maybe_listed")
        .select("row")
        .union(deduplicated.select("row"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
