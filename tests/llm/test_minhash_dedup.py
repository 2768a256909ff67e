import random
from unittest.mock import Mock

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.rows import (
    reference_components,
    reference_tokenize,
    generate_text,
    read_rows,
    create_texts_df,
)
from tillhouse.llm import minhash_dedup
from tillhouse.llm.kernels.batches import lengths_to_offsets
from tillhouse.llm.kernels.hyperminhash import (
    band_keys,
    estimate_jaccard,
    expected_collisions,
    sketch,
)
from tillhouse.llm.minhash_dedup import find_near_duplicates, near_duplicates


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = reference_tokenize(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = (
            len(left & right)
            if 3 * len(left) <= 4 * len(right) and 3 * len(right) <= 4 * len(left)
            else 0
        )
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    ids = [doc_id for doc_id, _ in rows]
    edges = [
        (ids[a], ids[b])
        for a in range(len(rows))
        for b in range(a)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    labels = reference_components(ids, edges)
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in zip(ids, shingle_sets)
    ]


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    return sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


@pytest.mark.parametrize("size", [7, 70, 7_000])
def test_pairs_at_threshold_share_lsh_band_and_have_accurate_jaccard_estimates(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size * 8 // 7), dtype=np.uint64
    )
    left = build_sketches(list(hashes[:, :size]))
    right = build_sketches(list(hashes[:, -size:]))
    estimates = [
        estimate_jaccard(a, size, b[None], np.array([size]))
        for a, b in zip(left, right)
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert (band_keys(left, 5) == band_keys(right, 5)).any(axis=1).all()
    assert not (band_keys(left, 5) == band_keys(right[::-1], 5)).any()


def test_expected_collisions_match_observed_mean():
    registers = build_sketches(
        list(np.random.default_rng(0).integers(2**64, size=(400, 900), dtype=np.uint64))
    )
    collisions = (
        (registers[:200, None] == registers[200:]) & (registers[200:] > 0)
    ).sum(axis=2)
    assert collisions.mean() == pytest.approx(
        expected_collisions(900, np.array([900]))[0], rel=0.1
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_rows(
        near_duplicates(spark, data_dir),
        brute_force_near_duplicates(read_rows(data_dir, "doc_id", "text")),
    )


def test_splitting_skewed_groups_into_blocks_preserves_matches(spark, as_if_large):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(900)]

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = str(rng.random())
        return " ".join(words)

    texts = [
        *[generate_text(1, 50)] * 120,
        *(replace_random_words(generate_text(2, 120), 1) for _ in range(120)),
        # Near-duplicates of the original that mostly do not match each other.
        *(replace_random_words(generate_text(3, 120), 3) for _ in range(60)),
        generate_text(3, 120),
        # A shared passage too short to match, a transitive chain, and pairs at and just below the Jaccard threshold.
        *(f"{generate_text(4, 70)} {generate_text(100 + n, 16)}" for n in range(60)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 400, 10)),
        *(" ".join(unique_words[500:end]) for end in (579, 604)),
        *(" ".join(unique_words[700:end]) for end in (778, 804)),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert_rows(
        find_near_duplicates(create_texts_df(spark, rows), max_block_bytes=12_000),
        brute_force_near_duplicates(rows),
    )


def test_splitting_templated_page_groups_preserves_matches(spark, monkeypatch):
    grouping_spy = Mock(wraps=minhash_dedup.group_by_rare_elements)
    monkeypatch.setattr(minhash_dedup, "group_by_rare_elements", grouping_spy)
    pages = [
        f"{generate_text(0, 104)} {generate_text(n, 19 + n % 9)}"
        for n in range(1, 1_000)
    ]
    # Add near-duplicates of some pages, and a page short enough to match the next shortest on the template alone.
    rows = list(
        enumerate(
            [
                *pages,
                *(f"{page} again" for page in pages[:50]),
                f"{generate_text(0, 104)} {generate_text(1_000, 14)}",
            ]
        )
    )
    assert_rows(
        find_near_duplicates(create_texts_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )
    grouping_spy.assert_called_once()
