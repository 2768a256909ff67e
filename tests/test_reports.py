"""Tests for batch reports that have no exact SQL equivalent, and for report side effects."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.comparing import assert_rows, fetch_rows
from tests.messages import make_cdc_payload, make_log_payload
from tillhouse.functions.clock import DAY_MS
from tillhouse.plans.audits.key_load import hot_keys_approx
from tillhouse.plans.comments.rating_model import RATING_METRICS, comment_rating_model
from tillhouse.plans.comments.repeats import comment_dedup_approx
from tillhouse.plans.comments.texts import (
    LOAD_COUNTS,
    comment_word_injection,
    word_list_load,
)
from tillhouse.plans.dimensions.codes import dictionary_catalog_table
from tillhouse.plans.dimensions.rules import (
    dimension_table_lifecycle,
    routing_rules_current,
)
from tillhouse.plans.ingest.archives import CHANGES_BY_DAY, day_range_backfill
from tillhouse.plans.ingest.normalizing import hex_payload_decode
from tillhouse.plans.reports.customers import device_user_identity
from tillhouse.plans.reports.estimates import (
    dwell_percentiles_approx,
    visitor_counts_approx,
)
from tillhouse.plans.reports.recommendations import (
    HIT_METRICS,
    POPULARITY_WEIGHT,
    recommend,
    sku_recommendations,
)
from tillhouse.plans.reports.sales import daily_trade_summary
from tillhouse.plans.search.keywords import search_keyword_split
from tillhouse.plans.search.segmentation import (
    find_best_segmentation,
    search_ambiguity_segmentation,
    search_box_segmentation,
)
from tillhouse.plans.windows.closing import page_count_closing_windows
from tillhouse.session import materialize
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.tables import WarehouseLocation
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, folder, awkward_dir, tmp_path
):
    output = str(tmp_path / "tables")
    archive = CHANGES_BY_DAY.at(WarehouseLocation(spark, output))
    day_range_backfill(spark, awkward_dir, output=output)
    counts_before = dict(archive.read().groupBy("ds").count().collect())
    folder.deliver(
        CHANGE_TOPIC,
        [make_cdc_payload("cart_info", "c", offset, id=1) for offset in (0, DAY_MS)],
    )
    for _ in range(2):
        counts_df = day_range_backfill(
            spark, str(folder), "2025-02-28", "2025-03-01", output
        )
    cart_counts_df = counts_df.filter("source_table = 'cart_info'").select(
        "ds", "change_ct"
    )
    assert_rows(cart_counts_df, [(20250228, 0), (20250301, 1)])
    del counts_before["20250228"]
    assert dict(archive.read().groupBy("ds").count().collect()) == counts_before | {
        "20250301": 1
    }


def test_dimension_tables_are_created_and_dropped_in_catalog(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        tables = dimension_table_lifecycle(spark, sample_dir, str(tmp_path)).collect()
    catalog = Database(WarehouseLocation(spark, str(tmp_path)))
    assert catalog.tables() == sorted(
        row.sink_table for row in tables if row.is_present
    )
    assert len(catalog.tables()) < len(tables)
    assert spark.table(catalog.qualified("dim_sku_info")).isEmpty()


def test_dictionary_table_replaces_previous_definition(spark, folder, tmp_path):
    dictionary_catalog_table(spark, str(folder), str(tmp_path / "tables"))
    folder.store("dim_base_dic", [{"dic_code": "07", "info": None}])
    assert_rows(
        dictionary_catalog_table(spark, str(folder), str(tmp_path / "tables")),
        [("07", None, None)],
    )


def test_trade_summary_reads_change_topic_once(spark, awkward_dir, monkeypatch):
    topics_read, read_topic = [], Inputs.topic
    monkeypatch.setattr(
        Inputs,
        "topic",
        lambda inputs, name: topics_read.append(name) or read_topic(inputs, name),
    )
    summary_df = daily_trade_summary(spark, awkward_dir)
    assert topics_read == [CHANGE_TOPIC] and not any(
        CHANGE_TOPIC in file for file in summary_df.inputFiles()
    )


def test_routing_rules_support_camel_case_column_names(spark, sample_dir):
    assert routing_rules_current(spark, sample_dir, camel_case=True).columns[-3:] == [
        "sinkRowKey",
        "columnNames",
        "sinceMs",
    ]


def test_word_list_load_overwrites_table_and_reports_counts(
    spark, sample_dir, tmp_path
):
    bucket = tmp_path / "bucket"
    bucket.mkdir()
    (bucket / "a.txt").write_bytes(b"one\r\n two ,one")
    (bucket / "b.bak").write_bytes(b"three")
    word_list_load(spark, sample_dir, str(tmp_path / "tables"))
    assert_rows(
        word_list_load(spark, sample_dir, str(tmp_path / "tables"), str(bucket)),
        [("one",), ("two",)],
    )
    assert_rows(
        LOAD_COUNTS.at(WarehouseLocation(spark, str(tmp_path / "tables"))).read(),
        [(1, 3, 2)],
    )


def test_keyword_splitter_is_callable_from_sql(spark, awkward_dir):
    search_keyword_split(spark, awkward_dir)
    keywords_df = spark.sql(
        "SELECT keyword FROM VALUES ('Red连衣裙子 red'), (NULL) AS t(phrase), LATERAL split_keywords(phrase)"
    )
    assert_rows(keywords_df, [("red",), ("连衣裙",), ("子",)])


def test_keyword_splitter_handles_large_lexicon_without_broadcast(
    spark, folder, as_if_large
):
    filler_words = [
        chr(0x7000 + n // 500) + chr(0x7000 + n % 500) for n in range(200_000)
    ]
    folder.store(
        "word_files",
        [
            {
                "object_name": "a.dic",
                "body": "\n".join([*filler_words, "连衣", "连衣裙", "裙子"]),
            }
        ],
    )
    numeric_payload = '{"common":{"mid":"m"},"page":{"item":12345678.90,"item_type":"keyword"},"ts":1740758400000}'
    folder.deliver(LOG_TOPIC, [numeric_payload])
    assert_rows(
        search_keyword_split(spark, str(folder)).select("keyword"),
        [("12345678",), ("90",)],
    )
    phrases_sql = "VALUES (1, 'Red连衣裙子 red'), (2, NULL), (3, ''), (4, 'x'), (5, '裙子,裙子'), (6, '裙子,裙子') AS t(n, phrase)"
    keywords_df = spark.sql(
        f"SELECT n, keyword FROM {phrases_sql}, LATERAL split_keywords(phrase)"
    )
    assert_rows(
        keywords_df,
        [(1, "red"), (1, "连衣裙"), (1, "子"), (4, "x"), (5, "裙子"), (6, "裙子")],
    )


def test_search_box_segmentation_uses_configured_units(spark, folder):
    expected = {
        "4万5千\u3000MAH 三 蜝": ["4万5千mah", "三蜝"],
        "3千克2个月饼": ["3千克", "2个", "月饼"],
        "1.5 3.片": ["1.5", "3", "片"],
    }
    folder.store(
        "unit_words",
        [
            {"unit": unit}
            for unit in ("mAh", "蜝", "克", "千克", "个", "个月", "片", "(")
        ],
    )
    folder.store("word_files", [{"object_name": "a.dic", "body": "月饼"}])
    phrases = [*expected, None, " ", "九" * 5_000]
    folder.store(
        "search_box",
        [
            {"search_id": n, "ts": 0, "phrase": phrase}
            for n, phrase in enumerate(phrases)
        ],
    )
    keywords_df = (
        search_box_segmentation(spark, str(folder))
        .filter("keyword <> '九'")
        .select("phrase", "pos", "keyword")
    )
    assert_rows(
        keywords_df,
        [
            (phrase, *indexed_token)
            for phrase, tokens in expected.items()
            for indexed_token in enumerate(tokens, start=1)
        ],
    )


def test_segmentation_resolves_ambiguous_phrases(spark, folder):
    expected = {
        "研究生命": ["研究", "生命"],
        "花生油 64 GB ５Ｇ": ["花", "生油", "64gb", "5g"],
        "生油": ["生油"],
        "2.5公斤花生 三双": ["2.5公斤", "花生", "三双"],
        "x15双卡 15双卡": ["x15", "双卡", "15", "双卡"],
        "3 公斤 5000毫安 1.5匹12片10万元": [
            "3公斤",
            "5000毫安",
            "1.5匹",
            "12片",
            "10万元",
        ],
    }
    folder.store(
        "word_files",
        [{"object_name": "a.dic", "body": "研究\n研究生\n生命\n花生\n生油\n双卡"}],
    )
    searches = [*expected, "生油", "生油", "🎁", ""]
    folder.deliver(
        LOG_TOPIC,
        [
            make_log_payload("m", 0, page={"item": item, "item_type": "keyword"})
            for item in searches
        ],
    )
    keywords_df = search_ambiguity_segmentation(spark, str(folder)).select(
        "phrase", "pos", "keyword"
    )
    assert_rows(
        keywords_df,
        [
            (phrase, *indexed_token)
            for phrase, tokens in expected.items()
            for indexed_token in enumerate(tokens, start=1)
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_segmentation_has_minimum_cost(seed):
    rng = random.Random(seed)
    search_counts = {
        "".join(rng.choices("甲乙丙", k=rng.randint(2, 3))): rng.randint(1, 50)
        for _ in range(8)
    }
    text = "".join(rng.choices("甲乙丙", k=9))

    def compute_cost(tokens):
        weight = sum(math.log1p(search_counts.get(token, 0)) for token in tokens)
        return sum(token not in search_counts for token in tokens), len(tokens), -weight

    delimited_texts = (
        "".join(map("".join, zip(text, (*separators, ""))))
        for separators in product(["", " "], repeat=len(text) - 1)
    )
    candidates = [
        tokens
        for tokens in map(str.split, delimited_texts)
        if all(len(token) == 1 or token in search_counts for token in tokens)
    ]
    matches = [
        (start, *entry)
        for entry in search_counts.items()
        for start in range(9)
        if text.startswith(entry[0], start)
    ]
    best = find_best_segmentation(text, matches)
    assert best in candidates
    assert compute_cost(best) == pytest.approx(min(map(compute_cost, candidates)))


def test_payment_callback_decoding_matches_python_int_parsing(spark, sample_dir):
    callbacks_sql = "SELECT id, image['callback_content'] FROM live_rows WHERE source_table = 'payment_info'"
    expected = []
    for payment_id, content in fetch_rows(sample_dir, callbacks_sql):
        is_hex = (content or "").startswith("0x")
        words = (
            ["0x" + chunk for chunk in re.findall("(?s).{64}", content[2:])]
            if is_hex
            else [content]
        )
        for pos, word in enumerate(words, start=1):
            digits = "0" if word is None else word
            units = (
                int(digits, 16 if is_hex else 10)
                if re.fullmatch("0x[0-9a-fA-F]+|[0-9]+", digits)
                else 10**38
            )
            values = (
                (units, Decimal(f"{units}e-18")) if units < 10**38 else (None, None)
            )
            expected.append((payment_id, pos, word, *values))
    assert_rows(hex_payload_decode(spark, sample_dir), expected)


def test_word_injection_is_deterministic_and_affects_a_fifth_of_comments(
    spark, large_sample_dir
):
    rows = sorted(comment_word_injection(spark, large_sample_dir).collect())
    comments_sql = "SELECT comment_id, comment_txt FROM live_comments WHERE comment_txt IS NOT NULL"
    assert [row[:2] for row in rows] == sorted(
        fetch_rows(large_sample_dir, comments_sql)
    )
    injected = [row.word for row in rows if row.word]
    assert abs(len(injected) - 0.2 * len(rows)) <= 1 + 2 * math.sqrt(len(rows))
    assert len(injected) / 2 < len(set(injected))
    assert {(word,) for word in injected} <= set(
        fetch_rows(large_sample_dir, "SELECT word FROM word_list_load")
    )
    assert all(
        row.new_txt == row.comment_txt + (f",{row.word}" if row.word else "")
        for row in rows
    )
    assert sorted(comment_word_injection(spark, large_sample_dir).collect()) == rows
    assert (
        sorted(comment_word_injection(spark, large_sample_dir, seed=1).collect())
        != rows
    )


def test_identity_groups_match_breadth_first_search(spark, sample_dir):
    adjacency = defaultdict(set)
    for mid, uid in fetch_rows(sample_dir, "SELECT mid, uid FROM log_records"):
        endpoints = {("device", mid), ("user", uid)} if uid else {("device", mid)}
        for endpoint in endpoints:
            adjacency[endpoint] |= endpoints
    expected = {}
    for start in sorted(adjacency):
        if start not in expected:
            component = frontier = {start}
            while (
                frontier := set().union(*(adjacency[node] for node in frontier))
                - component
            ):
                component = component | frontier
            type_counts = Counter(node_type for node_type, _ in component)
            expected |= dict.fromkeys(
                component, (start[1], type_counts["device"], type_counts["user"])
            )
    assert_rows(
        device_user_identity(spark, sample_dir),
        [(*node, *component) for node, component in expected.items()],
    )


def test_closing_windows_count_all_on_time_views(spark, sample_dir):
    counts = {
        (row.stt, row.page_id): row.pv_ct
        for row in page_count_closing_windows(spark, sample_dir).collect()
    }
    for stt, page_id, on_time_ct, view_ct in fetch_rows(
        sample_dir, "SELECT * FROM page_count_bounds"
    ):
        assert on_time_ct <= counts.pop((stt, page_id), 0) <= view_ct
    assert not counts


def test_approximate_dedup_returns_one_source_pair_per_key(spark, awkward_dir):
    pairs = set(
        fetch_rows(
            awkward_dir,
            "SELECT order_id, ts_ms, msg_id, info_msg_id FROM comment_order_wide",
        )
    )
    deduped_rows = comment_dedup_approx(spark, awkward_dir).collect()
    assert set(map(tuple, deduped_rows)) <= pairs
    assert (
        int(0.99 * len({pair[:2] for pair in pairs}))
        <= len(deduped_rows)
        == len({row[:2] for row in deduped_rows})
    )


def test_visitor_estimates_are_within_five_percent(spark, large_sample_dir):
    daily_stats = fetch_rows(
        large_sample_dir,
        "SELECT day, ch, count(*), list(DISTINCT mid) FROM page_views GROUP BY ALL",
    )
    estimates = {
        row[:2]: row for row in visitor_counts_approx(spark, large_sample_dir).collect()
    }
    assert len(estimates) == len(daily_stats)
    for day, ch, view_count, devices in daily_stats:
        devices_7d = {
            mid
            for other in daily_stats
            if other[1] == ch and 0 <= (day - other[0]).days < 7
            for mid in other[3]
        }
        row = estimates[day.isoformat(), ch]
        assert row.pv_ct == view_count
        assert (row.uv_1d, row.uv_7d) == pytest.approx(
            (len(devices), len(devices_7d)), rel=0.05, abs=2
        )


def test_dwell_percentile_rank_error_is_within_half_a_percent(spark, large_sample_dir):
    dwell_sql = "SELECT day::VARCHAR, page_id, list_sort(list(during_time)) FROM page_views WHERE during_time >= 0"
    groups = {
        group[:2]: group[2]
        for group in fetch_rows(large_sample_dir, dwell_sql + " GROUP BY ALL")
    }
    for row in dwell_percentiles_approx(spark, large_sample_dir).collect():
        values = groups.pop(row[:2])
        assert row.view_ct == len(values)
        tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not groups


def test_hot_key_detection_finds_all_hot_keys_and_no_cold_keys(spark, large_sample_dir):
    hot_keys = {
        row[:2]: row for row in hot_keys_approx(spark, large_sample_dir).collect()
    }
    for key_type, key, key_ct, total_ct in fetch_rows(
        large_sample_dir, "SELECT * FROM key_counts"
    ):
        if row := hot_keys.pop((key_type, key), None):
            assert row.total_ct == total_ct
            assert abs(row.est_ct - key_ct) <= 0.005 * total_ct <= key_ct
        else:
            assert key_ct < 0.01 * total_ct
    assert not hot_keys


def test_rating_model_outperforms_majority_class_baseline(
    spark, large_sample_dir, tmp_path
):
    rows = comment_rating_model(spark, large_sample_dir, str(tmp_path)).collect()
    held_out = [row for row in rows if row.appraise in ("1201", "1202", "1203")]
    assert all(row.comment_id[-1] in "05" for row in held_out)
    assert all(0 <= row.confidence <= 1 for row in rows)
    baseline_accuracy = max(Counter(row.appraise for row in held_out).values()) / len(
        held_out
    )
    accuracy = sum(row.predicted == row.appraise for row in held_out) / len(held_out)
    assert accuracy >= baseline_accuracy + 0.08
    assert_rows(
        RATING_METRICS.at(WarehouseLocation(spark, str(tmp_path))).read(),
        [(len(held_out), accuracy)],
    )


@pytest.mark.parametrize(("training", "predicted"), [([], "1201"), (["1203"], "1203")])
def test_rating_model_handles_insufficient_training_data(
    spark, folder, training, predicted
):
    comments = [
        make_cdc_payload(
            "comment_info", "c", 0, id=1, appraise=rating, comment_txt="poor"
        )
        for rating in training
    ]
    folder.deliver(
        CHANGE_TOPIC,
        [
            *comments,
            make_cdc_payload(
                "comment_info", "c", 0, id=5, appraise="1202", comment_txt="!"
            ),
        ],
    )
    assert_rows(
        comment_rating_model(spark, str(folder)).drop("confidence"),
        [("5", "1202", predicted)],
    )


def test_recommendations_match_brute_force_scoring(spark, as_if_large):
    rng = random.Random(1)
    skus = [f"s{n:02d}" for n in range(30)]
    histories = {
        f"u{n}": rng.sample(skus, size)
        for n, size in enumerate([30, 28, *range(1, 12), 1, 1, 2])
    }
    popularity = Counter(sku for history in histories.values() for sku in history)
    adjacent_counts = Counter(
        frozenset(pair)
        for history in histories.values()
        for pair in zip(history, history[1:])
    )
    expected = []
    for user, history in histories.items():
        scores = {
            sku: adjacent_counts[frozenset((history[-1], sku))]
            + POPULARITY_WEIGHT * popularity[sku] / popularity.total()
            for sku in skus
            if sku not in history
        }
        top_skus = sorted(scores, key=scores.get, reverse=True)[:3]
        expected += [
            (user, sku, scores[sku], rank) for rank, sku in enumerate(top_skus, start=1)
        ]
    interactions = [
        (user, sku, ts_ms)
        for user, history in histories.items()
        for ts_ms, sku in enumerate(history)
    ]
    interactions_df = materialize(
        spark.createDataFrame(
            interactions, "user_id string, sku_id string, ts_ms bigint"
        )
    )
    assert_rows(recommend(interactions_df, count=3), expected)


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    spark, large_sample_dir, tmp_path
):
    train_skus, held_out = defaultdict(set), set()
    for user, sku, day in fetch_rows(large_sample_dir, "SELECT * FROM chosen_skus"):
        if day < date(2025, 3, 5):
            train_skus[user].add(sku)
        else:
            held_out.add((user, sku))
    popular_skus = [
        sku
        for sku, _ in Counter(
            sku for skus in train_skus.values() for sku in skus
        ).most_common()
    ]
    baseline = {
        (user, sku)
        for user in train_skus
        for sku in [s for s in popular_skus[:500] if s not in train_skus[user]][:10]
    }
    rows = sku_recommendations(spark, large_sample_dir, output=str(tmp_path)).collect()
    recommended = {(row.user_id, row.sku_id) for row in rows}
    assert_rows(
        HIT_METRICS.at(WarehouseLocation(spark, str(tmp_path))).read(),
        [(len(recommended & held_out), len(held_out))],
    )
    assert len(recommended) == 10 * len(train_skus)
    assert len(recommended & held_out) >= 0.9 * len(baseline & held_out)
