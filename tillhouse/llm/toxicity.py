"""Toxicity scoring with a bidirectional GRU and attention over sliding windows of text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tillhouse.llm.corpus import in_fold, read_table, sanitize_text
from tillhouse.llm.kernels.batches import rebatch_by_bytes, offsets_to_segment_ids
from tillhouse.llm.kernels.gru import (
    Adam,
    Backward,
    Weights,
    forward,
    init_weights,
    sigmoid,
)
from tillhouse.llm.kernels.word_inputs import (
    WORDS_PER_STEP,
    EmbeddingBags,
    Windows,
    split_at_punctuation,
    word_and_character_bags,
)
from tillhouse.llm.kernels.words import IndexedWords, index_words
from tillhouse.llm.sampling import stratified_sample

THRESHOLD = 0.5

_BLOCK_BYTES = 16 << 20
_WINDOWS_PER_BATCH = 256
_EMBEDDING_WIDTHS = (2, 4)
_TEXTS_PER_STEP = 64
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """``tables`` embed words and character n-grams; ``network`` scores ``window`` words every ``stride`` words."""

    tables: list[np.ndarray]
    network: Weights
    window: int
    stride: int

    def score(self, column: str = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is toxic: the maximum over its windows.

        Null or empty texts and texts with no words score 0, as does every text if the model is untrained. Long
        texts are not truncated. The score depends only on the text, so duplicate rows get the same score and
        other columns are ignored.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([[], *self._scores(texts)]))

        return toxicity(sanitize_text(column)) if self.network else lit(0.0)

    def _scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BLOCK_BYTES
        ):
            words = index_words(batch["text"], split_at_punctuation)
            windows = Windows.cover(words.offsets, self.window, self.stride)
            starts = range(0, len(words.distinct) + 1, WORDS_PER_STEP)
            embeddings = [
                self.embed(
                    word_and_character_bags(words.distinct.slice(start, WORDS_PER_STEP))
                )
                for start in starts
            ]
            max_logits = np.full(len(batch), -np.inf)
            np.maximum.at(
                max_logits,
                offsets_to_segment_ids(windows.offsets),
                self.window_logits(np.vstack(embeddings), words, windows),
            )
            yield sigmoid(max_logits)

    def embed(self, bags: Sequence[EmbeddingBags]) -> np.ndarray:
        return np.hstack([bag.embed(table) for bag, table in zip(bags, self.tables)])

    def read(
        self, embeddings: np.ndarray, word_indices: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        return forward(
            self.network,
            embeddings.take(word_indices, axis=0).mT.copy() * mask[:, None],
            mask,
        )

    def window_logits(
        self, embeddings: np.ndarray, words: IndexedWords, windows: Windows
    ) -> np.ndarray:
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = self.read(embeddings, *windows.read(words.slots, batch))[0]
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 16 << 20,
    window: int = 64,
    stride: int = 48,
    hidden_size: int = 8,
    num_rounds: int = 3,
    steps_per_round: int = 100,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    The training sample is capped at ``max_rows`` texts and ``max_bytes``. A text's score is the maximum over its
    windows, so each round selects every text's top-scoring window and then takes gradient steps on those. Null
    and unmatched labels are ignored; if none remain, as with an empty table, an untrained model is returned.
    """
    if not 0 < stride <= window:
        raise ValueError("the stride must lie between 1 and the window's length")
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("label")
    )
    texts, toxic_labels = stratified_sample(docs, binary_labels, max_rows, max_bytes)
    if not toxic_labels or not len(
        (words := index_words(texts, split_at_punctuation)).slots
    ):
        return ToxicityModel([], {}, window, stride)
    trainer = _Trainer(words, np.array(toxic_labels), window, stride, hidden_size)
    for round_index in range(num_rounds):
        top_windows = trainer.worst_windows()
        for _ in range(steps_per_round):
            trainer.step(top_windows, pace=1 - round_index / num_rounds)
    return trainer.model


class _Trainer:
    def __init__(
        self,
        words: IndexedWords,
        toxic_labels: np.ndarray,
        window: int,
        stride: int,
        hidden_size: int,
    ) -> None:
        self._words, self._toxic = words, toxic_labels
        self._random = np.random.default_rng(0)
        self._windows = Windows.cover(words.offsets, window, stride)
        self._worded = np.flatnonzero(np.diff(words.offsets))
        self._bags = word_and_character_bags(words.distinct)
        self._trained = False

        doc_frequencies = np.zeros((2, len(words.distinct)))
        for i in self._worded:
            doc_frequencies[
                int(toxic_labels[i]),
                words.slots[words.offsets[i] : words.offsets[i + 1]],
            ] += 1
        negative, positive = doc_frequencies
        tables = [
            bag.initial_table(width, positive, negative)
            for bag, width in zip(self._bags, _EMBEDDING_WIDTHS)
        ]
        network = init_weights(sum(_EMBEDDING_WIDTHS), hidden_size, self._random)
        self.model = ToxicityModel(tables, network, window, stride)
        self._optimiser = Adam(network)

    def worst_windows(self) -> np.ndarray:
        """Return each text's top window, ranked by logit or, before training, by its words' squared embedding sums."""
        embeddings = self.model.embed(self._bags)
        windows = self._windows
        if self._trained:
            logits = self.model.window_logits(embeddings, self._words, windows)
        else:
            prefix_sums = np.append(
                0,
                np.cumsum(embeddings.sum(axis=1)[self._words.slots] ** 2, dtype=float),
            )
            logits = prefix_sums[windows.ends] - prefix_sums[windows.starts]
        return np.lexsort([logits, offsets_to_segment_ids(windows.offsets)])[
            windows.offsets[1:] - 1
        ]

    def step(self, top_windows: np.ndarray, pace: float) -> None:
        """Take a gradient step on a mini-batch of top windows, plus one random window per non-toxic text.

        ``pace`` scales the learning rates.
        """
        text_indices = self._random.choice(self._worded, _TEXTS_PER_STEP)
        negatives = text_indices[~self._toxic[text_indices]]
        offsets = self._windows.offsets
        window_indices = np.append(
            top_windows[text_indices],
            self._random.integers(offsets[negatives], offsets[negatives + 1]),
        )
        word_indices, mask = self._windows.read(self._words.slots, window_indices)
        unique_indices, word_indices = np.unique(word_indices, return_inverse=True)
        bags = [bag.take(unique_indices) for bag in self._bags]

        logits, backward = self.model.read(self.model.embed(bags), word_indices, mask)
        gradients, d_inputs = backward(
            sigmoid(logits) - self._toxic[np.append(text_indices, negatives)]
        )
        self._optimiser.step(gradients, _NETWORK_LEARNING_RATE * pace)
        d_embeddings = np.zeros((len(unique_indices), d_inputs.shape[1]), np.float32)
        np.add.at(d_embeddings, word_indices[mask], d_inputs.mT[mask])
        bag_gradients = np.hsplit(
            d_embeddings.clip(-1, 1), np.cumsum(_EMBEDDING_WIDTHS)[:-1]
        )
        for bag, table, gradient in zip(bags, self.model.tables, bag_gradients):
            bag.descend(table, _EMBEDDING_LEARNING_RATE * pace * gradient)
        self._trained = True


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. One fold in five is excluded from training and flagged ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
