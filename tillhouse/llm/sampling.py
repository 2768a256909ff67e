"""Size-limited sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from tillhouse.llm.corpus import sanitize_text
from tillhouse.operators.merging import combine
from tillhouse.operators.salting import salted_join
from tillhouse.session import store


def stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Return a roughly class-balanced sample of full texts and their labels, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns. Texts are deduplicated and sampled by hash, so the result is
    independent of partitioning. Empty texts and rows with a null id or label are excluded. If duplicates have
    conflicting labels, the maximum label is used.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    text_sizes = texts.select(
        "doc_id", "text_hash", octet_length("text").alias("bytes")
    )
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = text_sizes.filter(col("bytes").between(1, max_bytes)).join(
        doc_labels, "doc_id"
    )
    examples = store(combine(labelled, ["text_hash"]))
    label_counts = store(examples.groupBy("label").count())

    # `turn` approximates a random rank within each label: about n examples per label have a value below n.
    with_counts = salted_join(
        examples, label_counts, ["label"], "text_hash", counted_in="count"
    )
    ranked = with_counts.withColumn(
        "turn", expr("(text_hash / pow(2, 64) + 0.5) * count")
    )
    candidates = (
        ranked.filter(col("turn") < 2 * max_rows)
        .orderBy("turn", "text_hash")
        .limit(max_rows)
        .toArrow()
    )
    selected = candidates[
        : np.searchsorted(
            np.cumsum(candidates["bytes"].to_numpy()), max_bytes, side="right"
        )
    ]

    sample_keys = docs.sparkSession.createDataFrame(
        selected.select(["doc_id", "text_hash", "label"])
    )
    sample = (
        texts.join(broadcast(sample_keys), ["doc_id", "text_hash"])
        .distinct()
        .toArrow()
        .sort_by("text_hash")
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()
