import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.rows import read_rows, create_texts_df
from tillhouse.llm.bpe import bpe_round_trip, decode_ids, encode_texts
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.kernels.byte_pairs import SPLIT_PATTERN, PreTokenizer, Vocabulary

RANKS_FILE = "byte_bpe_50k.tiktoken"
TRICKY_TEXTS = st.text("  ''\n\t\x1c\x85\xa0　stdmlrveS1²é漢🙂.!́", max_size=40)


def load_tiktoken_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def split() -> PreTokenizer:
    return PreTokenizer()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS, max_size=5))
def test_pre_tokenizer_matches_split_regex(split, texts):
    words, counts = split(pa.array(texts, pa.string()))
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [word.decode() for word in words.to_pylist()] == sum(matches, [])
    assert counts.tolist() == [len(text_matches) for text_matches in matches]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_merges_match_tiktoken_for_short_and_long_words(name):
    letters = np.random.default_rng(0).choice(list("aaeethnré漢"), 700)
    words = ["".join(letters[length : 2 * length]) for length in range(1, 350)] + [
        "a" * 9,
        "=" * 999,
        " the",
    ]
    ids, offsets = Vocabulary.from_ranks(get_tokenizer_path(name)).encode(
        pa.array(words)
    )
    expected = load_tiktoken_encoding(name).encode_ordinary_batch(words)
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_round_trip_matches_tiktoken(spark, request, data):
    data_dir = request.getfixturevalue(data)
    encoding = load_tiktoken_encoding()
    expected = []
    for doc_id, text in read_rows(data_dir, "doc_id", "coalesce(text, '')"):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows(bpe_round_trip(spark, data_dir), expected)


def test_identical_and_empty_blocks_are_not_merged(spark, vocabulary):
    rows = [(1, "It's the same")] * 6 + [(2, "")] * 6 + [(3, "and the rest")]
    encoded = encode_texts(
        create_texts_df(spark, rows).coalesce(2), vocabulary, block_bytes=100
    )
    assert (
        encoded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    )
    encoding = load_tiktoken_encoding()
    assert_rows(
        encoded.select("doc_id", "ids"),
        [(doc_id, encoding.encode_ordinary(text)) for doc_id, text in rows],
    )


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([],), ([15496, None, -1, 10**9, 995],)], "ids array<int>"
    )
    assert_rows(
        decode_ids(df, vocabulary), [(b"",), (b"",), ("Hello��� world".encode(),)]
    )
