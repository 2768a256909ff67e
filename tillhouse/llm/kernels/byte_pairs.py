"""Byte-level BPE with vectorised pre-tokenization and batched merging."""

import base64
import heapq
import json
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillhouse.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

# The GPT-2 pre-tokenization pattern, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max
# Words up to this length are merged as rows of a matrix; longer words are merged individually using a heap.
_MATRIX_WIDTH = 200


class PreTokenizer:
    """Vectorised implementation of `SPLIT_PATTERN` that finds boundaries from adjacent character classes."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._classes = np.full(len(all_chars), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\p{White_Space}+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        char_classes = self._byte_classes(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True

        # A pre-token starts where the character class changes, unless a leading space has already started it.
        is_token_start = is_text_start.copy()
        is_token_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )

        # Split off the last character of a whitespace run that is followed by non-whitespace.
        is_space = char_classes == _SPACE
        last_space_idx = (
            np.flatnonzero(
                is_space[:-2] & is_space[1:-1] & ~is_space[2:] & ~is_text_start[2:-1]
            )
            + 1
        )
        while (is_continuation_byte := data[last_space_idx] >> 6 == 0b10).any():
            last_space_idx -= is_continuation_byte
        is_token_start[last_space_idx] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[
                    ~is_text_start[matches + i]
                    & (data.take(matches + i, mode="clip") == byte)
                ]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        token_offsets = np.flatnonzero(is_token_start)
        return to_binary_array(data, token_offsets), np.diff(
            np.searchsorted(token_offsets, offsets)
        )

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = self._classes.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._classes[codepoints],
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        return classes


class Vocabulary:
    """BPE token bytes and merge rules. Merges are applied lowest rank first."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[int, bytes, bytes]],
        whole_words: bool,
    ) -> None:
        """If ``whole_words`` is set, pre-tokens already in the vocabulary are encoded directly, bypassing merges."""
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._whole_words = whole_words
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = pd.Index(
            [ids[left] * len(self.tokens) + ids[right] for _, left, right in merges],
            dtype="int64",
        )
        self._ranks = np.array([*(rank for rank, _, _ in merges), _NO_MERGE], np.int32)
        self._merged = np.zeros(self._ranks[:-1].max(initial=0) + 1, np.int32)
        self._merged[self._ranks[:-1]] = [
            ids[left + right] for _, left, right in merges
        ]

    @classmethod
    def from_ranks(cls, path: str) -> Self:
        """Load a tiktoken file. Two tokens merge if their concatenation is a token, whose id is the merge rank."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        splits = (
            (rank, token[:i], token[i:])
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        return cls(
            ids,
            [split for split in splits if split[1] in ids and split[2] in ids],
            whole_words=True,
        )

    @classmethod
    def from_json(cls, path: str) -> Self:
        """Load a Hugging Face tokenizers file. Special token strings are treated as ordinary text."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        settings = (
            splitter.get("type"),
            splitter.get("add_prefix_space"),
            splitter.get("use_regex", True),
        )
        if config["normalizer"] or settings != ("ByteLevel", False, True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # This format keeps the code points of printable non-space bytes and remaps the rest starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (rank, token_bytes[left], token_bytes[right])
            for rank, (left, right) in enumerate(pairs)
        ]
        ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        return cls(ids, merges, whole_words=model.get("ignore_merges", False))

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning a flat array of token ids and each pre-token's offset into it."""
        data, offsets = flatten_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Write each word's ids at its byte offset. Unused positions stay negative.
        ids = np.full(len(data), -1, np.int32)
        if self._whole_words:
            whole_word_ids = (
                pc.index_in(words.cast(pa.binary()), self.tokens)
                .fill_null(-1)
                .to_numpy()
            )
            ids[starts] = whole_word_ids
            starts = starts[whole_word_ids < 0]
            lengths = lengths[whole_word_ids < 0]
        is_long = lengths > _MATRIX_WIDTH
        self._merge_short(data, starts[~is_long], lengths[~is_long], ids)
        pair_ranks = (
            dict(zip(self._pairs.tolist(), self._ranks.tolist()))
            if is_long.any()
            else {}
        )
        for start, length in zip(starts[is_long], lengths[is_long]):
            merged = self._merge_long(
                self._byte_ids[data[start : start + length]].tolist(), pair_ranks
            )
            ids[start : start + len(merged)] = merged
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self.tokens) + right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Batch words by length, apply each word's lowest-rank merge, and carry it into the next shorter batch."""
        max_length = lengths.max(initial=0)
        pos, ids, ranks = (
            starts[:0],
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length), np.int32),
        )
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_pos = starts[lengths == width]
            new_ids = self._byte_ids[data[new_pos[:, None] + columns]]
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            pos, ids, ranks = (
                np.append(pos, new_pos),
                np.vstack([ids, new_ids]),
                np.vstack([ranks, new_ranks]),
            )

            best_idx = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(best_idx)), best_idx]
            can_merge = best_rank != _NO_MERGE
            out[pos[~can_merge, None] + columns] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (columns != best_idx[:, None] + 1)
            pos, best_idx = pos[can_merge], best_idx[can_merge]
            ids, ranks = (
                matrix[keep_mask].reshape(len(best_idx), width - 1)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(best_idx))
            ids[rows, best_idx], ranks[rows, best_idx] = (
                self._merged[best_rank[can_merge]],
                _NO_MERGE,
            )
            for left in (best_idx - 1, best_idx):
                in_bounds = (left >= 0) & (left < width - 2)
                row, column = rows[in_bounds], left[in_bounds]
                ranks[row, column] = self._rank(ids[row, column], ids[row, column + 1])

    def _merge_long(
        self, ids: list[int | None], pair_ranks: dict[int, int]
    ) -> list[int]:
        end, vocab_size = len(ids), len(self.tokens)
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or ids[left] is None or next_idx[left] == end:
                return None
            return pair_ranks.get(ids[left] * vocab_size + ids[next_idx[left]])

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_idx[left]
                ids[left], ids[right] = int(self._merged[rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for changed_idx in (prev_idx[left], left):
                    if (rank := get_pair_rank(changed_idx)) is not None:
                        heapq.heappush(heap, (rank, changed_idx))
        return [token_id for token_id in ids if token_id is not None]
