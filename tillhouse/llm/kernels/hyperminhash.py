"""Word shingle sets and their HyperMinHash sketches, based on Yu and Weber, "HyperMinHash" (2020)."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.kernels.batches import (
    hash_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
)
from tillhouse.llm.kernels.words import index_words, split_at_blanks

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
# A 16-bit register encodes the bucket's minimum hash: its leading zero count plus one, then the bits after its
# leading one. A value of 0 marks an empty bucket.
_MANTISSA_BITS = 10
_FRACTION_BITS = 53


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated 64-bit hashes of each text's word shingles, and the per-text offsets."""
    words = index_words(texts, split_at_blanks)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that shingles never span texts and a short text still yields one full shingle.
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words.slots) + shingle_size * len(texts), np.uint64)
    padded[concat_ranges(starts, lengths)] = hash_values(words.distinct).take(
        words.slots
    )
    combined = np.zeros(len(padded) - shingle_size, np.uint64)
    for i, multiplier in enumerate(
        splitmix64(np.arange(shingle_size, dtype=np.uint64)) | 1
    ):
        combined += padded[i : i - shingle_size] * multiplier
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = splitmix64(combined[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = _is_run_start(hashes, offsets)
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _is_run_start(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a row of registers per sorted set. A hash's top bits select its bucket; the next bits form a fraction."""
    buckets = hashes >> 64 - _BUCKET_BITS
    is_bucket_min = _is_run_start(buckets, offsets)
    fractions = np.maximum(
        hashes[is_bucket_min] << _BUCKET_BITS >> 64 - _FRACTION_BITS, 1
    )
    mantissas, exponents = np.frexp(fractions.astype(float))
    values = (_FRACTION_BITS + 1 - exponents) << _MANTISSA_BITS | (
        (2 * mantissas - 1) * 2**_MANTISSA_BITS
    ).astype(int)
    registers = np.zeros((len(offsets) - 1, BUCKETS), "<u2")
    registers[
        offsets_to_segment_ids(offsets)[is_bucket_min], buckets[is_bucket_min]
    ] = values
    return registers


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers in each sketch. The sketched sets must be non-empty.

    Each empty bucket copies the first non-empty bucket in its own random probe sequence, so two small sets match
    on it with the same probability as on any other bucket (Shrivastava, "Optimal densification", 2017).
    """
    probes = (
        splitmix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    densified = registers.astype(np.uint64)
    set_ids, buckets = np.nonzero(registers == 0)
    for probe in probes:
        source_buckets = probe[buckets]
        source_values = registers[set_ids, source_buckets]
        found = source_values > 0
        densified[set_ids[found], buckets[found]] = (
            source_buckets[found] + 1
        ) << 16 | source_values[found]
        set_ids = set_ids[~found]
        buckets = buckets[~found]
    hashes = splitmix64(densified | np.arange(BUCKETS, dtype=np.uint64) << 32)
    num_bands = BUCKETS // band_size
    return (
        hashes[:, : num_bands * band_size]
        .reshape(len(registers), num_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    bin_edges = 0.5 ** np.arange(_FRACTION_BITS + 1)
    # Within an exponent bin, minimum hashes collide if they quantise to the same mantissa.
    bin_probs = np.diff(np.exp(-np.outer(rate + other_rates, bin_edges)))
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (bin_probs @ bin_edges[1:])
        / 2**_MANTISSA_BITS
    )


def estimate_jaccard(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity to each other sketch: matches minus expected collisions, over non-empty buckets."""
    num_nonempty = np.count_nonzero(others | registers, axis=1)
    num_matches = np.count_nonzero(others == registers, axis=1) - (
        BUCKETS - num_nonempty
    )
    return (num_matches - expected_collisions(size, other_sizes)) / num_nonempty
