"""Tests for the generic operators against brute-force results, using both small-data and large-data query plans."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.comparing import assert_rows
from tillhouse.operators import timeline
from tillhouse.operators.expiring_memory import with_ttl_state
from tillhouse.operators.graphs import find_ancestors, connected_components
from tillhouse.operators.hot_keys import find_hot_keys, split_hot_keys
from tillhouse.operators.lookup import join_dimension, semi_join
from tillhouse.operators.merging import top
from tillhouse.operators.salting import salted_join
from tillhouse.operators.time_joins import (
    join_first_within,
    join_latest,
    join_asof_forward,
    join_within,
)
from tillhouse.operators.word_matching import extract_longest_matches
from tillhouse.session import default_settings, materialize

EVENTS_SCHEMA = "k string, ts_ms bigint, msg_id bigint, offer bigint"


@pytest.fixture(params=["small", "large"])
def stored(request, spark):
    """Return a factory for materialized DataFrames of known size, parametrized over small- and large-data plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


def _generate_skewed_events(seed: int, count: int = 300) -> list[tuple]:
    """Generate events sorted by (key, timestamp, ID). About half share one hot key, many with the same timestamp."""
    rng = random.Random(seed)
    rows = []
    for msg_id in rng.sample(range(10 * count), count):
        key = rng.choice(["hot"] * 10 + [None] * 2 + [f"k{rng.randrange(20)}"] * 8)
        ts_ms = rng.choice([150, rng.randrange(300), rng.randrange(300)])
        rows.append(
            (key, ts_ms, msg_id, rng.randrange(100) if rng.random() < 0.15 else None)
        )
    return sorted(rows, key=lambda row: (row[0] or "", row[1], row[2]))


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_columns_are_computed_per_key(stored):
    events, expected = _generate_skewed_events(1), []
    for _, group in groupby(events, key=lambda row: row[0]):
        rows = list(group)
        for i, row in enumerate(rows):
            earlier, later = (
                [r[3] for r in part if r[3] is not None]
                for part in (rows[:i], rows[i + 1 :])
            )
            nearest = (earlier[-1] if earlier else None, later[0] if later else None)
            expected.append((*row, *nearest, max(earlier, default=None), sum(earlier)))
    window_funcs = (
        timeline.previous,
        timeline.following,
        timeline.max_before,
        timeline.sum_before,
    )
    window_cols = {f"{func.__name__}_offer": func("offer") for func in window_funcs}
    assert_rows(
        timeline.add_window_columns(
            stored(events, EVENTS_SCHEMA), ["k"], ["ts_ms", "msg_id"], window_cols
        ),
        expected,
    )


def test_hot_key_rows_with_same_timestamp_are_spread_across_slices(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "0 AS ts_ms", "id AS msg_id"
    )
    regular_df, hot_df = split_hot_keys(
        df, ["k"], ["ts_ms", "msg_id"], find_hot_keys(df, ["k"])
    )
    slice_sizes = [row["count"] for row in hot_df.groupBy("slice_no").count().collect()]
    assert (regular_df.count(), sum(slice_sizes)) == (600, 300)
    assert max(slice_sizes) <= 30


def test_time_joins(stored):
    left_rows = _generate_skewed_events(2)
    right_rows = _generate_skewed_events(3)
    left_df = stored(left_rows, EVENTS_SCHEMA)
    right_df = stored(right_rows, EVENTS_SCHEMA)

    def find_matches(row, lookback_ms, lookahead_ms):
        same_key = (
            other for other in right_rows if row[0] is not None and other[0] == row[0]
        )
        return [
            other[2]
            for other in same_key
            if row[1] - lookback_ms <= other[1] <= row[1] + lookahead_ms
        ]

    def assert_pairs(joined_df, expected):
        assert_rows(joined_df.selectExpr("msg_id", "p.msg_id AS partner"), expected)

    assert_pairs(
        join_latest(left_df, {"p": right_df}, ["k"], 3, 5),
        [(r[2], (find_matches(r, 3, 5) or [None])[-1]) for r in left_rows],
    )
    assert_pairs(
        join_asof_forward(left_df, right_df, ["k"], "p", 4),
        [(r[2], (find_matches(r, 0, 4) or [None])[0]) for r in left_rows],
    )
    assert_pairs(
        join_within(left_df, right_df, ["k"], "p", 4),
        [(r[2], match_id) for r in left_rows for match_id in find_matches(r, 4, 4)],
    )
    first_matches = [
        (r[2], min(find_matches(r, 4, 4))) for r in left_rows if find_matches(r, 4, 4)
    ]
    assert_pairs(join_first_within(left_df, right_df, ["k"], "p", 4), first_matches)


@pytest.mark.parametrize("ttl_ms", [0, 7, 90])
def test_state_expires_and_reads_do_not_refresh_ttl(spark, stored, ttl_ms):
    events = [
        (key or "none", ts_ms, msg_id, msg_id)
        for key, ts_ms, msg_id, _ in _generate_skewed_events(4)
    ]
    expected, state = [], {}
    for key, ts_ms, msg_id, value in events:
        if key not in state or ts_ms > state[key][0] + ttl_ms:
            state[key] = (ts_ms, value)
        expected.append((key, ts_ms, msg_id, value, *state[key]))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_rows(
            with_ttl_state(stored(events, EVENTS_SCHEMA), "k", ttl_ms), expected
        )


def test_word_matching_is_leftmost_longest(stored):
    rng = random.Random(5)
    alphabet = "ab.\\]^好🎁\n"
    words = {"".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(60)}
    texts = ["".join(rng.choices(alphabet, k=size)) for size in (*range(30), 3_000)] + [
        None
    ]

    def find_matches(text):
        matches, pos = [], 0
        while pos < len(text or ""):
            longest = max(
                (word for word in words if text.startswith(word, pos)),
                key=len,
                default="",
            )
            matches += [longest] if longest else []
            pos += len(longest) or 1
        return matches

    words_df = stored([(word,) for word in words], "word string")
    matches_df = extract_longest_matches(
        stored([(text,) for text in texts], "body string"), "body", words_df, "hits"
    )
    assert_rows(matches_df, [(text, find_matches(text)) for text in texts])


def test_empty_word_list_matches_nothing(stored):
    matches_df = extract_longest_matches(
        stored([("abc",)], "body string"), "body", stored([], "word string"), "hits"
    )
    assert_rows(matches_df, [("abc", [])])


@pytest.mark.parametrize("edges_per_task", [5, 1_000])
def test_connected_components_of_chain_star_and_isolated_node(spark, edges_per_task):
    edges = (
        [(f"c{n}", f"c{n + 1}") for n in range(120)]
        + [("s", f"s{n}") for n in range(60)]
        + [("l", "l")]
    )
    labels = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    ).collect()
    assert len(labels) == 121 + 61 + 1
    assert (
        len({row.component for row in labels})
        == len({(row.node[0], row.component) for row in labels})
        == 3
    )


def test_ancestor_traversal_stops_at_cycles_and_unknown_parents(spark):
    parents = {str(n): str(n + 1) for n in range(20)} | {
        "20": "13",
        "self": "self",
        "orphan": "gone",
        "top": None,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [(node, ancestor, depth) for depth, ancestor in enumerate(path)]
    assert_rows(
        find_ancestors(
            spark.createDataFrame(list(parents.items()), "node string, parent string")
        ),
        expected,
    )


def test_dimension_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    fact_df = spark.range(10**9)
    large_dim_df = spark.range(50_000).selectExpr("id", "sha2(string(id), 256) AS name")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "BroadcastHashJoin" not in _get_physical_plan(
            join_dimension(fact_df, large_dim_df, ["id"])
        )
        assert "BroadcastHashJoin" in _get_physical_plan(
            join_dimension(fact_df, large_dim_df.filter("id < 10"), ["id"])
        )


def test_semi_join_is_null_safe(stored):
    left_df = stored([("a",), ("b",), (None,)], "k string")
    right_df = stored([("a",), ("a",), (None,)], "k string")
    assert_rows(semi_join(left_df, right_df, ["k"]), [("a",), (None,)])


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = _get_physical_plan(
        top(spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], ["id DESC"], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, as_if_large, how
):
    left_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS k"
    )
    right_df = spark.range(0, 9_000, 2).selectExpr("int(id) AS k", "-id AS v")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(left_df, right_df, ["k"], "id", how)
        assert_rows(joined_df, left_df.join(right_df, "k", how).collect())
        hot_rows_per_partition = Counter(
            partition_id
            for k, partition_id in joined_df.selectExpr(
                "k", "spark_partition_id()"
            ).collect()
            if k == 0
        )
    assert max(hot_rows_per_partition.values(), default=0) < 1_000
