import zlib
from functools import cache

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.llm.rows import read_rows, create_texts_df, with_conflicting_columns
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.kernels.bin_completion import BinCompletion, best_fit_decreasing
from tillhouse.llm.kernels.byte_pairs import Vocabulary
from tillhouse.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    packed_sequences,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: frozenset[int]) -> tuple[int, int]:
        candidates = [(*solve(remaining - {item}), sizes[item]) for item in remaining]
        return min(
            (
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in candidates
            ),
            default=(1, 0),
        )

    return solve(frozenset(range(len(sizes))))[0]


def assert_contiguous(plan: pd.DataFrame, capacity: int) -> None:
    plan = plan.sort_values("offset")
    end_offsets = plan.groupby("sequence_id").length.cumsum()
    assert (end_offsets - plan.length == plan.offset).all() and (
        end_offsets <= capacity
    ).all()


def test_bin_completion_is_optimal_and_sometimes_beats_best_fit():
    rng, improved_count = np.random.default_rng(0), 0
    for low, high in [(1, 31), (5, 17), (7, 13)] * 50:
        sizes = rng.integers(low, high, 9).tolist()
        counts = np.bincount(sizes, minlength=31)
        incumbent = best_fit_decreasing(counts)
        bins = BinCompletion(counts, 10**6).improve(incumbent)
        assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 30
        assert len(bins) == optimal_bin_count(sizes, 30)
        improved_count += len(bins) < len(incumbent)
    assert improved_count >= 3


def test_zero_step_budget_returns_incumbent():
    counts = np.bincount([4, 4, 3, 3, 3, 3], minlength=11)
    incumbent = best_fit_decreasing(counts)
    assert (
        len(incumbent) == 3 and BinCompletion(counts, 0).improve(incumbent) == incumbent
    )
    assert BinCompletion(counts, 50).improve(incumbent) == [(4, 3, 3), (4, 3, 3)]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_chunks_match_reference_tokenizer_and_pack_densely(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = []
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for doc_id, text in read_rows(input_dir, "doc_id", "coalesce(text, '')"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_df = packed_sequences(spark, input_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    plan = packed_df.toPandas()
    assert_contiguous(plan, 2048)
    assert plan.sequence_id.nunique() <= plan.length.sum() / 2048 + 2


def test_packs_multiple_groups_with_repeated_and_invalid_lengths(spark):
    lengths = [3] * 300 + [4] * 150 + [10, 10, None, 0, 11]
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "tokens int")
    chunks_df = with_conflicting_columns(chunks_df).withColumn(
        "length", chunks_df.tokens
    )
    plan = pack_chunks(chunks_df, 10, group_size=100).toPandas()
    assert len(plan) == len(lengths) and plan.sequence_id.isna().sum() == 3
    assert_contiguous(plan.dropna(), 10)
    assert plan.sequence_id.nunique() <= 157


def test_assembled_sequences_contain_chunk_token_ids(spark):
    vocabulary = Vocabulary.from_json(get_tokenizer_path(TOKENIZER_FILE))
    chunks_df = split_into_chunks(
        create_texts_df(spark, [(1, "a b c d e f"), (2, None)]),
        vocabulary,
        4,
        end_id=50_256,
    )
    sequences = assemble_sequences(pack_chunks(chunks_df, 4)).collect()
    assert sorted(
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in sequences
    ) == [
        ([64, 275, 269, 50_256], [1, 2], [0, 3]),
        ([288, 304, 277, 50_256], [1], [0]),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(get_tokenizer_path("word_bpe_49k.json"))
