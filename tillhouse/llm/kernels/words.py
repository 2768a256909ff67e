"""Split texts into words and dictionary-encode them as sequences of word ids."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
    release_memory,
)

# Maps texts to a flat, ordered array of their words and the word count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# End-of-text sentinel. Words are never empty, so it cannot collide with one.
END = b""

_SPLIT_BYTES = 1 << 19


class IndexedWords(NamedTuple):
    """Dictionary-encoded texts. ``slots[offsets[i] : offsets[i + 1]]`` holds text ``i``'s indices into ``distinct``."""

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def index_words(texts: pa.Array, splitter: Splitter) -> IndexedWords:
    """Split texts in small batches and dictionary-encode the words. Requires at least one text."""
    batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text", _SPLIT_BYTES)
    words, counts = zip(*(splitter(batch["text"]) for batch in batches))
    encoded = pa.concat_arrays(words).dictionary_encode()
    del words
    release_memory(texts.nbytes)
    return IndexedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
    )


def chunk_by_word_count(
    word_ids: np.ndarray, offsets: np.ndarray, words_per_chunk: int = 1 << 18
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (text slice, word ids, offsets) chunks of about ``words_per_chunk`` words, never splitting a text."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // words_per_chunk)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(offsets) - 1]):
        yield slice(start, end), word_ids[offsets[start] : offsets[end]], offsets[
            start : end + 1
        ] - offsets[start]


def split_at_blanks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, offsets = flatten_bytes(tokens.values)
    non_empty = np.diff(offsets) > 0
    counts = np.diff(lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()])
    return to_binary_array(data, offsets[np.append(non_empty, True)]), counts


def split_and_end(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts with `split_at_blanks` and append the `END` sentinel to each."""
    words, counts = split_at_blanks(texts)
    data, offsets = flatten_bytes(words)
    ends = np.cumsum(counts)
    return to_binary_array(data, np.insert(offsets, ends, offsets[ends])), counts + 1
