import pytest

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.rows import create_texts_df
from tillhouse.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    exact_duplicates,
    find_exact_duplicates,
    hash_duplicate_candidates,
)
from tillhouse.llm.key_filter import BLOOM_FILTER_WORDS


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        exact_duplicates(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir
    )


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark):
    docs = create_texts_df(
        spark, [(1, "of its own length"), (2, "abcd-1"), (3, "ABCD-2"), (4, "wxyz-1")]
    )
    hashed = hash_duplicate_candidates(
        docs, (), prefix_chars=4, filter_words=BLOOM_FILTER_WORDS
    ).filter("digest IS NOT NULL")
    assert_rows(hashed.select("doc_id"), [(2,), (3,)])


def test_case_folding_is_ascii_only(spark):
    docs = create_texts_df(
        spark, [(1, "École A"), (2, "École a"), (3, "école a"), (None, "ÉCOLE A")]
    )
    expected = [(1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (None, 2, 3, False)]
    assert_rows(find_exact_duplicates(docs), expected)


def test_handles_hot_key_and_saturated_bloom_filter(spark, as_if_large):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text"
    )
    expected = [
        (n, 2_997, 1_000, n == 2_997) if n % 3 == 0 else (n, n, 1, True)
        for n in range(3_000)
    ]
    assert_rows(find_exact_duplicates(docs, prefix_chars=1, filter_words=1), expected)


def test_texts_are_neither_shuffled_nor_sent_to_python(spark, sample_dir):
    digests = hash_duplicate_candidates(
        spark.read.parquet(f"{sample_dir}/documents.parquet"),
        (),
        256,
        BLOOM_FILTER_WORDS,
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "SortMergeJoin", "ShuffledHashJoin")
    )
