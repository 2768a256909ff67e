"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A word's probability is the transition P(class | preceding classes) times the emission P(word | class).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tillhouse.llm.corpus import select_id_and_text, in_fold, read_table
from tillhouse.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    hash_values,
    rebatch_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sum,
)
from tillhouse.llm.kernels.exchange import (
    END_CLASS,
    count_class_bigrams,
    context_affinities,
    exchange_classes,
    encode_ngram_ids,
    witten_bell,
)
from tillhouse.llm.kernels.words import END, index_words, split_and_end, split_at_blanks
from tillhouse.llm.statistics import count_text_events
from tillhouse.llm.word_lookup import BLOCK_BYTES, look_up_words
from tillhouse.session import store

_COUNT_BLOCK_BYTES = 4 << 20
_CONTEXT_BLOCK_BYTES = 1 << 20
_SUFFIX_BYTES = 3
# Additive smoothing for every word in a class, including the one unknown word reserved per class.
_PSEUDOCOUNT = 0.5
_MAX_TABLE_CELLS = 1 << 24


@dataclass(frozen=True)
class ClusteringUnits:
    """Units for exchange clustering: one per ``frequent`` word, with all other words pooled by suffix hash."""

    frequent: pa.Array
    pools: int

    def __len__(self) -> int:
        return len(self.frequent) + self.pools

    def of_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
        suffixes = to_binary_array(
            data[concat_ranges(offsets[1:] - lengths, lengths)],
            lengths_to_offsets(lengths),
        )
        pool_ids = len(self.frequent) + (hash_values(suffixes) % self.pools).astype(
            np.int32
        )
        return pc.coalesce(pc.index_in(words, self.frequent), pool_ids).to_numpy()

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        words = index_words(texts, split_and_end)
        return self.of_words(words.distinct).take(words.slots)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` materializes every training ``word`` with its ``count`` and ``word_class``.

    The sizes of the other fields depend only on the hyperparameters. ``transitions`` holds the conditional
    probability of the last class in each class n-gram. ``class_tokens`` and ``class_words`` hold the token count
    and distinct word count per class.
    """

    vocabulary: DataFrame
    units: ClusteringUnits
    unit_classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    order: int = 3,
    frequent_words: int = 1_023,
    pools: int = 1_024,
    sweeps: int = 6,
) -> ClassModel:
    """Fit word classes, transitions and emissions on all tokens in ``docs``, without pruning the vocabulary.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Spark counts
    bigrams of `ClusteringUnits`, and the exchange algorithm runs exactly on that fixed-size table. A final
    distributed exchange step can then reassign each pooled word to another class based on its own neighbours.
    Transitions are counted before that final step and emissions after it.

    Null text is treated as empty. An empty input produces a uniform distribution over classes.
    """
    if (
        not 2 <= classes <= 256
        or order < 1
        or max(classes**order, (frequent_words + pools) ** 2) > _MAX_TABLE_CELLS
    ):
        raise ValueError(
            f"choose 2 to 256 classes, and tables of at most {_MAX_TABLE_CELLS} n-grams"
        )
    texts = select_id_and_text(docs).select("text")
    units = ClusteringUnits(
        pa.array([END, *_get_most_frequent_words(texts, frequent_words)], pa.binary()),
        pools,
    )
    num_units = len(units)
    bigram_counts = count_text_events(
        texts,
        lambda block: encode_ngram_ids(units.of_texts(block), num_units, 2),
        num_units**2,
        _COUNT_BLOCK_BYTES,
    ).reshape(num_units, num_units)
    unit_classes = exchange_classes(bigram_counts, classes, sweeps).astype(np.int32)
    ngram_counts = count_text_events(
        texts,
        lambda block: encode_ngram_ids(
            unit_classes.take(units.of_texts(block)), classes, order
        ),
        classes**order,
        _COUNT_BLOCK_BYTES,
    )

    frequent_idx = slice(len(units.frequent))
    frequent = pa.table(
        {
            "word": units.frequent,
            "count": bigram_counts[frequent_idx].sum(axis=1),
            "word_class": unit_classes[frequent_idx],
        }
    )
    rare = _reassign_rare_words(
        texts,
        units,
        unit_classes,
        count_class_bigrams(bigram_counts, unit_classes, classes),
    )
    vocabulary = store(
        rare.unionByName(
            docs.sparkSession.createDataFrame(frequent).filter("count > 0").coalesce(1)
        )
    )
    class_tokens, class_words = np.zeros((2, classes), np.int64)
    for word_class, num_tokens, num_words in (
        vocabulary.groupBy("word_class").agg(F.sum("count"), count("*")).collect()
    ):
        class_tokens[word_class], class_words[word_class] = num_tokens, num_words
    transitions = witten_bell(ngram_counts.reshape([classes] * order))
    return ClassModel(
        vocabulary, units, unit_classes, transitions, class_tokens, class_words
    )


def _get_most_frequent_words(texts: DataFrame, limit: int) -> list[bytes]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            words = index_words(batch["text"], split_at_blanks)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.slots)}
            )

    counts = (
        texts.mapInArrow(count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return [
        bytes(word) for word, _ in counts.orderBy(desc("count"), "word").take(limit)
    ]


def _reassign_rare_words(
    texts: DataFrame,
    units: ClusteringUnits,
    unit_classes: np.ndarray,
    class_bigrams: np.ndarray,
) -> DataFrame:
    """Return each pooled word with its count and the class that best fits its contexts.

    A word only leaves its pool's class if the gain covers the cost of encoding a class, log(number of classes).
    """
    num_classes = len(class_bigrams)
    affinities = context_affinities(class_bigrams)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            words = index_words(batch["text"], split_and_end)
            word_units = units.of_words(words.distinct)
            token_classes = (
                unit_classes.astype(np.uint8).take(word_units).take(words.slots)
            )
            is_rare = word_units >= len(units.frequent)
            positions = np.flatnonzero(is_rare.take(words.slots))
            slots = words.slots.take(positions).astype(np.int64)
            packed_contexts = np.sort(
                (slots << 8 | token_classes.take(positions + 1)) << 8
                | token_classes.take(positions - 1)
            )
            offsets = lengths_to_offsets(
                np.bincount(slots, minlength=len(is_rare))[is_rare]
            )
            neighbours = to_binary_array(packed_contexts.astype("<u2"), offsets)
            yield pa.record_batch(
                {"word": words.distinct.filter(is_rare), "neighbours": neighbours}
            )

    def select_best_classes(
        words: pa.Array, context_counts: np.ndarray
    ) -> pa.RecordBatch:
        gains = context_counts @ affinities
        gains[
            :, (class_bigrams.sum(axis=1) == 0) | (np.arange(num_classes) == END_CLASS)
        ] = -np.inf
        gains[np.arange(len(words)), unit_classes[units.of_words(words)]] += np.log(
            num_classes
        )
        best_classes = gains.argmax(axis=1).astype(np.int32)
        return pa.record_batch(
            {
                "word": words,
                "count": context_counts.sum(axis=1) // 2,
                "word_class": best_classes,
            }
        )

    def reassign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over the last word of each batch, since its rows may continue in the next batch.
        pending_word = pa.array([], pa.binary())
        pending_counts = np.zeros((0, 2 * num_classes), np.int64)
        for batch in rebatch_by_bytes(batches, "neighbours", _CONTEXT_BLOCK_BYTES):
            words = pa.concat_arrays([pending_word, batch["word"]]).dictionary_encode()
            neighbours, offsets = flatten_bytes(batch["neighbours"])
            flat_idx = (
                words.indices[len(pending_word) :].to_numpy().repeat(np.diff(offsets))
                * 2
                * num_classes
                + neighbours
            )
            flat_idx[1::2] += num_classes
            context_counts = np.bincount(
                flat_idx, minlength=len(words.dictionary) * 2 * num_classes
            ).reshape(-1, 2 * num_classes)
            context_counts[: len(pending_word)] += pending_counts
            yield select_best_classes(words.dictionary[:-1], context_counts[:-1])
            pending_word = words.dictionary[-1:]
            pending_counts = context_counts[-1:]
        yield select_best_classes(pending_word, pending_counts)

    contexts = (
        texts.mapInArrow(extract_contexts, "word binary, neighbours binary")
        .repartition("word")
        .sortWithinPartitions("word")
    )
    return contexts.mapInArrow(
        reassign_classes, "word binary, count long, word_class int"
    )


def score_texts(
    docs: DataFrame, model: ClassModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``score`` (log10 probability) and ``perplexity`` of its full text.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the log10
    probability under a unigram model with add-one smoothing. Out-of-vocabulary words are assigned a class by
    suffix. The vocabulary lookup uses a shuffle join regardless of its size.

    Null or empty text is scored as just the end token, and long texts are not truncated. Rows with a null or
    duplicate id are scored independently. An empty input returns no rows. Other columns are ignored.
    """
    units = model.units
    unit_classes = model.unit_classes
    log_transitions = np.log10(model.transitions)
    train_tokens = int(model.class_tokens.sum())
    unigram_total = train_tokens + model.class_words.sum() + 1
    class_totals = model.class_tokens + _PSEUDOCOUNT * (model.class_words + 1)

    def join_vocabulary(words: DataFrame) -> DataFrame:
        return words.join(model.vocabulary, "word", "left").selectExpr(
            "block",
            "slot",
            "coalesce(count, 0) AS count",
            "word_class",
            "if(count IS NULL, word, NULL) AS unknown",
        )

    def score_batch(
        doc_ids: pa.Array,
        slots: np.ndarray,
        offsets: np.ndarray,
        word_stats: pa.RecordBatch,
    ) -> pa.RecordBatch:
        counts = word_stats["count"].to_numpy().take(slots)
        classes = word_stats["word_class"].fill_null(END_CLASS).to_numpy().take(slots)
        classes[counts == 0] = unit_classes[
            units.of_words(word_stats["unknown"].take(slots[counts == 0]))
        ]
        log_emissions = np.log10((counts + _PSEUDOCOUNT) / class_totals.take(classes))
        scores = segment_sum(
            log_emissions
            + log_transitions.take(
                encode_ngram_ids(classes, len(log_transitions), log_transitions.ndim)
            ),
            offsets,
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "n_known": segment_sum(np.sign(counts), offsets),
                "train_tokens": np.full(len(doc_ids), train_tokens),
                "base_score": segment_sum(
                    np.log10((counts + 1) / unigram_total), offsets
                ),
                "score": scores,
                "perplexity": 10 ** (-scores / np.diff(offsets)),
            }
        )

    schema = """doc_id long, n_tokens long, n_known long, train_tokens long,
        base_score double, score double, perplexity double"""
    return look_up_words(
        docs, split_and_end, join_vocabulary, score_batch, schema, block_bytes
    )


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds; ``held_out`` flags the remaining fold."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    scores = score_texts(docs, fit_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
