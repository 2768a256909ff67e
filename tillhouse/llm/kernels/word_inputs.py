"""Neural network inputs for text: sliding windows of words, with hashed word and character n-gram features."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.batches import (
    to_binary_array,
    to_code_points,
    flatten_bytes,
    hash_values,
    lengths_to_offsets,
    concat_ranges,
    segment_sum,
)
from tillhouse.llm.kernels.words import chunk_by_word_count, split_at_blanks

_BUCKET_BITS = 19
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZES = range(4, 8)
# Each word expands to dozens of n-grams, so words are processed in batches of this size.
WORDS_PER_STEP = 8_192
_HASH_FACTOR = np.uint32(0x9E3779B1)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 32 for byte in range(256)],
    np.uint8,
)


def split_at_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words on non-alphanumeric ASCII characters."""
    data, offsets = flatten_bytes(texts)
    return split_at_blanks(
        to_binary_array(_PUNCTUATION_TO_SPACE.take(data), offsets).view(pa.string())
    )


class Windows(NamedTuple):
    """Sliding windows. Window ``i`` spans words ``starts[i]:ends[i]``; ``offsets[t]`` is text ``t``'s first window."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    size: int

    @classmethod
    def cover(cls, word_offsets: np.ndarray, size: int, stride: int) -> Self:
        """Create a window every ``stride`` words, aligning each text's last window with the end of the text."""
        lengths = np.diff(word_offsets)
        last_starts = np.maximum(lengths - size, 0)
        counts = np.where(lengths > 0, -(-last_starts // stride) + 1, 0)
        relative_starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            last_starts.repeat(counts),
        )
        starts = word_offsets[:-1].repeat(counts) + relative_starts
        return cls(
            starts,
            np.minimum(starts + size, word_offsets[1:].repeat(counts)),
            lengths_to_offsets(counts),
            size,
        )

    def read(
        self, word_ids: np.ndarray, window_indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and validity mask of the selected windows, both shaped (time steps, windows)."""
        positions = self.starts[window_indices] + np.arange(self.size)[:, None]
        return (
            word_ids.take(positions, mode="clip"),
            positions < self.ends[window_indices],
        )


class EmbeddingBags(NamedTuple):
    """Row indices into an embedding table, grouped into one bag per word."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        sizes = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.concatenate([part.rows for part in parts]), lengths_to_offsets(sizes)
        )

    def take(self, word_ids: np.ndarray) -> Self:
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return type(self)(
            self.rows[concat_ranges(self.offsets[word_ids], sizes)],
            lengths_to_offsets(sizes),
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        totals = [
            segment_sum(table.take(rows, axis=0), offsets)
            for _, rows, offsets in chunk_by_word_count(self.rows, self.offsets)
        ]
        return np.vstack(totals) * self._scales()

    def descend(self, table: np.ndarray, step: np.ndarray) -> None:
        """Update ``table`` in place by gradient descent. ``step`` is the scaled gradient of the `embed` output."""
        for column, update in zip(table.T, (step * self._scales()).T):
            np.subtract.at(column, self.rows, update.repeat(np.diff(self.offsets)))

    def initial_table(
        self,
        embedding_dim: int,
        positive_counts: np.ndarray,
        negative_counts: np.ndarray,
    ) -> np.ndarray:
        """Initialize an embedding table with smoothed positive-class log-odds in the first column and zeros elsewhere.

        ``positive_counts`` and ``negative_counts`` are each word's document frequencies by class. A document-level
        label does not identify the relevant windows, so without this warm start training would pick them at random.
        """
        pos_freq, neg_freq = np.zeros((2, _BUCKETS))
        for word_slice, rows, offsets in chunk_by_word_count(self.rows, self.offsets):
            np.add.at(
                pos_freq, rows, positive_counts[word_slice].repeat(np.diff(offsets))
            )
            np.add.at(
                neg_freq, rows, negative_counts[word_slice].repeat(np.diff(offsets))
            )
        positive_rate = (pos_freq.sum() + 1) / (pos_freq.sum() + neg_freq.sum() + 2)
        prior = 2 / min(positive_rate, 1 - positive_rate)
        log_odds = np.log(
            (pos_freq / positive_rate + prior)
            / (neg_freq / (1 - positive_rate) + prior)
        )
        table = np.zeros((_BUCKETS, embedding_dim), np.float32)
        table[:, 0] = np.maximum(
            log_odds - np.sqrt(1 / (pos_freq + 1) + 1 / (neg_freq + prior)) - 0.25, 0
        )
        return table

    def _scales(self) -> np.ndarray:
        return np.maximum(np.diff(self.offsets), 1).astype(np.float32)[:, None] ** -0.5


def word_and_character_bags(words: pa.Array) -> tuple[EmbeddingBags, EmbeddingBags]:
    """Hash each lowercased word and its character n-grams, including boundary markers, into embedding bags."""
    batches = (
        _bags(words.slice(start, WORDS_PER_STEP))
        for start in range(0, len(words) + 1, WORDS_PER_STEP)
    )
    word_bags, ngram_bags = zip(*batches)
    return EmbeddingBags.joined(word_bags), EmbeddingBags.joined(ngram_bags)


def _bags(words: pa.Array) -> tuple[EmbeddingBags, EmbeddingBags]:
    padded_words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(words.view(pa.string())), ">", ""
    )
    word_bags = EmbeddingBags(
        (hash_values(padded_words) % _BUCKETS).astype(np.int32),
        np.arange(len(words) + 1),
    )
    code_points, offsets = to_code_points(padded_words)
    prefix_lengths = concat_ranges(np.ones(len(words), np.int64), np.diff(offsets))
    hashes = np.ones(len(code_points), np.uint32)
    ngrams = []
    for size in range(1, _NGRAM_SIZES.stop):
        prev_hashes = np.roll(hashes, 1)
        hashes = (prev_hashes ^ prev_hashes >> 15 ^ code_points) * _HASH_FACTOR
        ngrams += [hashes >> 32 - _BUCKET_BITS] * (size in _NGRAM_SIZES)
    valid_mask = prefix_lengths[:, None] >= np.array(_NGRAM_SIZES)
    ngram_counts = np.clip(
        prefix_lengths - _NGRAM_SIZES.start + 1, 0, len(_NGRAM_SIZES)
    )
    return word_bags, EmbeddingBags(
        np.column_stack(ngrams)[valid_mask].view(np.int32),
        lengths_to_offsets(ngram_counts)[offsets],
    )
