"""Language identification: calibrated logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from tillhouse.llm.corpus import in_fold, read_table, sanitize_text
from tillhouse.llm.kernels.batches import (
    ROW_OVERHEAD_BYTES,
    to_binary_array,
    to_code_points,
    flatten_bytes,
    rebatch_by_bytes,
    segment_sum,
)
from tillhouse.llm.kernels.ftrl import (
    FollowTheRegularisedLeader,
    fit_temperature,
    softmax,
)
from tillhouse.llm.sampling import stratified_sample
from tillhouse.llm.statistics import count_text_events

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_FEATURE_BITS = 19
_NUM_FEATURES = 1 << _FEATURE_BITS
# Limit the batch size so that a text index and a feature index can be packed into 32 bits.
_BLOCK_BYTES = ROW_OVERHEAD_BYTES << 31 - _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
# ASCII digits, punctuation and whitespace carry little language signal, so normalize them to spaces.
_ASCII_FOLDING = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_CALIBRATION_SHARE = 5
_EXCERPTS_PER_TEXT = 3
_MAX_EXCERPT_WORDS = 24


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of each text in a batch, returning feature indices, counts and per-text offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    code_points, offsets = to_code_points(
        to_binary_array(_ASCII_FOLDING.take(data), offsets).view(pa.string())
    )
    base_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
    text_keys = np.repeat(base_keys[:-1], np.diff(offsets))
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]) * _HASH_FACTOR
        end_text_keys = text_keys[shift:]
        keys.append(
            (end_text_keys | hashes >> 32 - _FEATURE_BITS)[
                end_text_keys == text_keys[: len(end_text_keys)]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (unique_keys % _NUM_FEATURES).astype(np.intp),
        counts,
        np.searchsorted(unique_keys, base_keys),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of L2-normalized sparse TF-IDF vectors as (feature indices, values, offsets)."""
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", _BLOCK_BYTES
    ):
        features, counts, offsets = _ngram_counts(batch["text"])
        values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
        yield features, values / np.repeat(
            np.sqrt(segment_sum(values**2, offsets)), np.diff(offsets)
        ), offsets


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    ``weights`` has one row per language and one column for each of the ``features`` retained by L1 regularization.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        feature_to_column = np.full(_NUM_FEATURES, len(self.features))
        feature_to_column[self.features] = np.arange(len(self.features))
        padded_weights = np.pad(self.weights, [(0, 0), (0, 1)])
        batch_logits = [np.empty((0, len(self.languages)))]
        for features, values, offsets in _tf_idf(texts, self.idf):
            columns = feature_to_column.take(features)
            batch_logits.append(
                np.column_stack(
                    [
                        segment_sum(row.take(columns) * values, offsets)
                        for row in padded_weights
                    ]
                )
            )
        return np.concatenate(batch_logits)

    def identify(self, column: str = "text") -> Column:
        """Return a struct column with the predicted language (``lang_pred``) and its probability (``score``).

        Texts that are null, empty or contain no letters get "und" with score 0, as do all texts if the model has no
        languages. Texts are never truncated, and ties are broken alphabetically. Predictions depend only on the
        text, so duplicate rows get the same result and other columns are ignored.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            probabilities = softmax(self.logits(texts) / self.temperature)
            predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, probabilities.max(axis=1)], ["lang_pred", "score"]
            )

        text = sanitize_text(column)
        return (
            when(text.rlike(r"\p{L}"), predict(text)).otherwise(undetermined)
            if self.languages
            else undetermined
        )


def fit_language_identifier(
    docs: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` of documents with a non-null ``lang``.

    Document frequencies are computed over all labelled documents. Weights are fitted on a sample of at most
    ``max_rows`` texts and ``max_bytes``, with a fifth held out for calibration. Each sampled text is augmented
    with a few short excerpts so that the weights and calibration generalize to short texts. If there are no
    labelled documents (e.g. the input is empty), the model has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull())
    labels = labelled.select("doc_id", col("lang").cast("string").alias("label"))
    texts, sample_labels = stratified_sample(labelled, labels, max_rows, max_bytes)
    languages, class_ids = np.unique(np.array(sample_labels, str), return_inverse=True)
    doc_freqs = count_text_events(
        labelled, lambda batch: _ngram_counts(batch)[0], _NUM_FEATURES, _BLOCK_BYTES
    )
    # Every text is padded with spaces, so the maximum document frequency equals the document count.
    idf = (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)

    is_holdout = np.zeros(len(class_ids), bool)
    for class_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(class_ids == class_id)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True
    weights = _fit_weights(
        *_augment_with_excerpts(texts.filter(~is_holdout), class_ids[~is_holdout]),
        idf,
        len(languages),
        l1,
        l2,
    )
    features = np.flatnonzero(weights.any(axis=1))
    model = LanguageIdentifier(
        languages.tolist(), idf, features, np.ascontiguousarray(weights[features].T)
    )
    holdout_texts, holdout_class_ids = _augment_with_excerpts(
        texts.filter(is_holdout), class_ids[is_holdout]
    )
    return replace(
        model,
        temperature=fit_temperature(model.logits(holdout_texts), holdout_class_ids),
    )


def _augment_with_excerpts(
    texts: pa.Array, class_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Add short random excerpts of each text and return the shuffled examples with their class ids."""
    rng, examples = np.random.default_rng(0), []
    for text in texts.to_pylist():
        words = text.split()
        lengths = (_MAX_EXCERPT_WORDS ** rng.random(_EXCERPTS_PER_TEXT)).astype(int)
        starts = rng.integers(np.maximum(len(words) - lengths, 0) + 1)
        examples += [
            text,
            *(
                " ".join(words[start : start + length])
                for start, length in zip(starts, lengths)
            ),
        ]
    order = rng.permutation(len(examples))
    return (
        pa.array(examples, pa.string()).take(order),
        class_ids.repeat(1 + _EXCERPTS_PER_TEXT)[order],
    )


def _fit_weights(
    texts: pa.Array,
    class_ids: np.ndarray,
    idf: np.ndarray,
    num_classes: int,
    l1: float,
    l2: float,
) -> np.ndarray:
    learner = FollowTheRegularisedLeader(_NUM_FEATURES, num_classes, l1, l2)
    labels = iter(class_ids)
    for features, values, offsets in _tf_idf(texts, idf):
        for start, end in pairwise(offsets):
            learner.learn(features[start:end], values[start:end], next(labels))
    return learner.weights()


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document. The third flagged as ``held_out`` is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = (
        fit_language_identifier(docs.filter(~held_out)).identify().alias("guess")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "guess.*"
    )
