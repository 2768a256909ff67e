"""Tests for streaming job outputs, options and restart behavior."""

import json
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import (
    generate_edge_case_topics,
    generate_malformed_topics,
    write_edge_case_tables,
)
from tests.comparing import assert_rows
from tests.messages import make_cdc_payload, make_log_payload, make_rule
from tillhouse.functions.clock import DAY_MS, HOUR_MS
from tillhouse.plans.comments.moderation import CommentModeration
from tillhouse.plans.comments.ratings import CommentFact
from tillhouse.plans.comments.repeats import ApproximateCommentDedup
from tillhouse.plans.comments.widening import CommentOrderWide
from tillhouse.plans.dimensions.sync import DimensionSync
from tillhouse.plans.facts.carts import CartAddFact
from tillhouse.plans.facts.line_outcomes import PaymentSuccessFact
from tillhouse.plans.facts.log_split import LogSplit
from tillhouse.plans.facts.orders import UnpaidOrderAlerts
from tillhouse.plans.facts.routing import FactRouting
from tillhouse.plans.ingest.archives import DayBucketArchive
from tillhouse.plans.ingest.change_feed import ChangeFeed
from tillhouse.plans.ingest.cleaning import ChangeQuarantine, RedeliveryDedup
from tillhouse.plans.ingest.log_files import LogFileIngest
from tillhouse.plans.layers import JOBS, run_warehouse
from tillhouse.plans.windows.closing import WatermarkedPageCounts
from tillhouse.plans.windows.page_views import LayeredPageViewWindow, PageViewWindow
from tillhouse.plans.windows.users import CartUserWindow
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs
from tillhouse.streaming.jobs import Warehouse


def test_job_recovers_from_failure_after_write_without_duplicates(
    house, run, monkeypatch
):
    original_apply = CartAddFact.apply

    def apply_then_fail(job, batch, batch_id):
        original_apply(job, batch, batch_id)
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CartAddFact, "apply", apply_then_fail)
        run(
            CartUserWindow(house),
            make_cdc_payload("cart_info", "c", 0, id=1, user_id=1, sku_num=2),
        )
    windows_df = run(
        CartUserWindow(house),
        make_cdc_payload("cart_info", "c", 1, id=2, user_id=2, sku_num=3),
    )
    assert_rows(windows_df.select("cart_add_uu_ct"), [(2,)])
    assert_rows(
        CartAddFact(house).additions.read().select("key", "sku_num"),
        [("1", 2), ("2", 3)],
    )


def test_job_rejects_existing_tables_without_checkpoint(house, run, tmp_path):
    run(CartAddFact(house), make_cdc_payload("cart_info", "c", 0, id=1))
    with pytest.raises(ValueError, match="holds no progress"):
        run(
            CartAddFact(
                Warehouse(
                    house.inputs, house.output.root, str(tmp_path / "other_state")
                )
            )
        )


def test_all_config_errors_are_reported_before_startup(house):
    with pytest.raises(
        ValueError,
        match="no job named nonsense; the state location is missing; .* option speed",
    ):
        run_warehouse(
            ["cart_add_fact", "nonsense"], house.inputs, house.output.root, "", speed=3
        )
    assert not Path(house.output.root).exists()


def test_longer_window_counts_order_once_across_restarts(house, folder):
    for detail_id, offset in enumerate([0, 50_000]):
        detail = make_cdc_payload(
            "order_detail",
            "c",
            offset,
            id=detail_id,
            order_id=7,
            split_total_amount="2.50",
        )
        folder.deliver(
            CHANGE_TOPIC,
            [detail, make_cdc_payload("order_info", "c", offset, id=7, province_id=1)],
        )
        run_warehouse(
            ["province_order_window"],
            house.inputs,
            house.output.root,
            house.state,
            window_seconds=60,
        )
    windows_df = (
        JOBS["province_order_window"](house)
        .result()
        .select("edt", "order_count", "order_amount")
    )
    assert_rows(windows_df, [("2025-03-01 00:01:00", 1, 5)])


def test_jobs_tolerate_malformed_payloads(house, folder):
    write_edge_case_tables(folder)
    for topic, payloads in generate_malformed_topics().items():
        folder.deliver(topic, payloads)
    jobs = [job_cls(house) for job_cls in JOBS.values() if job_cls is not LogFileIngest]
    house.run(*jobs)
    assert all(
        job.result().collect()
        for job in (LogSplit(house), CommentOrderWide(house), FactRouting(house))
    )


def test_feed_started_without_snapshot_skips_snapshot_on_restart(house, run):
    run(
        ChangeFeed(house, changes_only=True), make_cdc_payload("sku_info", "c", 0, id=1)
    )
    assert_rows(
        run(ChangeFeed(house), make_cdc_payload("sku_info", "d", 1, id=1)).select("op"),
        [("c",), ("d",)],
    )


def test_log_files_are_ingested_exactly_once(house, tmp_path):
    job = LogFileIngest(house, str(tmp_path / "logs"))
    for name, text in {
        "20250301/a.log": "x\nx\n{broken\n",
        "20250301/b.log": "x\n",
        "ds=20250302/a.log": "é",
    }.items():
        file = tmp_path / "logs" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8")
        house.run(job)
    house.run(job)
    assert_rows(
        job.result(),
        [("20250301", "x", 3), ("20250301", "{broken", 1), ("20250302", "é", 1)],
    )


def test_files_arriving_with_month_old_mtime_are_read_exactly_once(
    house, folder, run, tmp_path
):
    ingest_job = LogFileIngest(house, str(tmp_path / "logs"))
    cart_job = CartAddFact(house)
    month_ago = time.time() - 30 * DAY_MS / 1_000
    (day_dir := tmp_path / "logs" / "20250301").mkdir(parents=True)
    (day_dir / "new.log").write_text("new")
    house.run(ingest_job)
    run(cart_job, make_cdc_payload("cart_info", "c", 0, id=1))
    (day_dir / "old.log").write_text("old")
    folder.deliver(CHANGE_TOPIC, [make_cdc_payload("cart_info", "c", 0, id=2)])
    for file in (
        day_dir / "old.log",
        max((folder.path / "db_topic.parquet").iterdir()),
    ):
        os.utime(file, (month_ago, month_ago))
    for _ in range(2):
        house.run(ingest_job, cart_job)
    assert_rows(ingest_job.result().drop("ds"), [("new", 1), ("old", 1)])
    assert_rows(cart_job.result().select("id"), [("1",), ("2",)])


def test_topic_is_split_into_clean_and_quarantined_messages(house, run):
    job = ChangeQuarantine(house)
    assert_rows(
        run(job, make_cdc_payload("t", "c", 0, id=1), None), [(2, "null_payload", None)]
    )
    assert_rows(job.clean().select("msg_id"), [(1,)])
    assert sorted(path.name for path in Path(job.folder).glob("output=*")) == [
        "output=clean",
        "output=quarantine",
    ]


def test_redelivered_messages_are_deduplicated_across_restarts(house, run):
    job = RedeliveryDedup(house)
    payload = make_cdc_payload("t", "c", 0, id=1)
    run(job, payload, payload)
    run(job, payload, payload + " ")
    assert_rows(job.kept.history().select("msg_id"), [(1,), (4,)])


def test_archive_respects_file_size_limit_with_large_messages(house, run):
    job = DayBucketArchive(house, file_bytes=200_000)
    rng = random.Random(0)
    run(
        job,
        *(
            make_log_payload("m", 0, trace=rng.randbytes(2_000).hex())
            for _ in range(400)
        ),
        "",
        topic=LOG_TOPIC,
    )
    files = list(Path(job.archive.path).rglob("*.parquet"))
    assert {file.parts[-3] for file in files} == {
        "table_name=20250301",
        "table_name=error_bucket",
    }
    assert len(files) == 10 and max(file.stat().st_size for file in files) < 200_000


def test_dimension_sync_applies_rule_changes_between_batches(house, folder, run):
    job = DimensionSync(house)
    sink_config = {"sink_table": "dim_t", "sink_row_key": "id"}
    rules = [
        make_rule(1, "dim", "r", 0, sink_columns="a", **sink_config),
        make_rule(2, "dim", "u", 5, sink_columns="b", **sink_config),
        make_rule(3, "dim", "d", 9, **sink_config),
    ]

    def run_batch(rule_count, *payloads):
        folder.store("route_config", rules[:rule_count])
        return run(job, *payloads).select("row_key", "column_name")

    assert_rows(
        run_batch(1, *(make_cdc_payload("t", "c", n, id=n, a=1, b=2) for n in (4, 5))),
        [("4", "a"), ("5", "a")],
    )
    assert_rows(
        run_batch(2, make_cdc_payload("t", "c", 6, id=6, a=1, b=2)),
        [("5", "b"), ("6", "b")],
    )
    assert_rows(
        job.sink("dim_t").select("row_key", "cell_value"), [("5", "2"), ("6", "2")]
    )
    assert_rows(run_batch(3, make_cdc_payload("t", "c", 10, id=7, a=1, b=2)), [])
    assert job.sink_tables().isEmpty()
    with pytest.raises(LookupError):
        job.sink("dim_t")


def test_fact_routing_picks_up_new_rule_without_restart(house, folder):
    job = FactRouting(house)
    rules = [
        make_rule(n, "fact", "c", 10 * n, source_type="insert", sink_table=f"fact_{n}")
        for n in (0, 1)
    ]
    query = job.start(processingTime="0 seconds")
    try:
        for rule_count, offsets in ((1, [1]), (2, [11, 2])):
            folder.store("route_config", rules[:rule_count])
            folder.deliver(
                CHANGE_TOPIC,
                [make_cdc_payload("t", "c", offset, id=1) for offset in offsets],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.result().select("msg_id", "sink_table"),
        [(1, "fact_0"), (2, "fact_1"), (3, "fact_0")],
    )
    assert Path(job.topics.path, "table_name=fact_1").is_dir()


def test_log_bodies_preserve_record_with_corrected_is_new_flag(house, run):
    out_of_order = [
        make_log_payload("late", 5, is_new="0"),
        make_log_payload("late", 6, is_new="1"),
        make_log_payload("late", 4, is_new="1"),
    ]
    payloads = [
        *out_of_order[:2],
        *generate_edge_case_topics()[LOG_TOPIC],
        out_of_order[2],
    ]
    job = LogSplit(house)
    run(job, *payloads[:200], topic=LOG_TOPIC)
    rows = run(job, *payloads[200:], topic=LOG_TOPIC).collect()
    assert {
        row.is_new for row in job.outputs.history().filter("is_correction").collect()
    } == {"0", "1"}
    excluded_fields = {
        "err": (),
        "start": ("err",),
        "page": ("err", "displays", "actions"),
    }
    for row in rows:
        payload = payloads[row.msg_id - 1]
        if row.target == "dirty":
            assert row.body == payload
            continue
        record = json.loads(payload)
        if record["common"].get("is_new") == "1":
            record["common"]["is_new"] = row.is_new
        if row.target in excluded_fields:
            expected = {
                name: value
                for name, value in record.items()
                if name not in excluded_fields[row.target]
            }
        else:
            expected = {
                name: record[name]
                for name in ("common", "page", "ts")
                if name in record
            }
            expected[row.target] = record[f"{row.target}s"][row.pos - 1]
        assert json.loads(row.body) == expected


def test_log_split_corrects_only_common_is_new_and_preserves_number_formatting(
    house, run
):
    payload = """{"common":{"ext":{"is_new":"1"},"mid":7.50,"vc":2.10,"is_new":"1"},"page":{"page_id":1E2},
        "displays":[{"item":12345678.90}],"rate":0.10,"ts":1740758400005}"""
    job = LogSplit(house)
    expected = json.loads(payload, parse_float=lambda text: ["number", text])
    truncated = [payload[:end] for end in range(len(payload))]
    assert run(job, payload, *truncated, topic=LOG_TOPIC).filter(
        "target = 'dirty'"
    ).count() == len(truncated)
    # A late-arriving earlier event invalidates the stored rows; the resent payload is corrected on arrival.
    result_df = run(job, make_log_payload("7.50", 0), payload, topic=LOG_TOPIC).filter(
        "page_id IS NOT NULL"
    )
    fields_df = result_df.select("target", "mid", "is_new", "page_id", "item")
    assert_rows(
        fields_df,
        [
            ("page", "7.50", "0", "1E2", None),
            ("display", "7.50", "0", "1E2", "12345678.90"),
        ]
        * 2,
    )
    expected["common"]["is_new"], expected["display"] = "0", expected.pop("displays")[0]
    for row in result_df.collect():
        excluded_field = "display" if row.target == "page" else "rate"
        body = json.loads(row.body, parse_float=lambda text: ["number", text])
        assert body == {
            name: value for name, value in expected.items() if name != excluded_field
        }


def test_log_split_ignores_json_whitespace(house, run):
    elements = [
        {"item": "a,}"},
        {"x": {"item": "no"}, "item": "b"},
        {"item": 'c"'},
        {"item": 7.0},
        {"id": "item"},
    ]
    common = {"mid": "m", "is_new": "1", "vc": 2.0}
    spaced = make_log_payload(
        "m",
        1,
        common=common,
        page={"page_id": "p"},
        displays=elements,
        actions=[{"item": ""}],
        err={},
    )
    compact = json.dumps(json.loads(spaced), separators=(",", ":"))
    result_df = run(
        LogSplit(house), make_log_payload("m", 0), spaced, compact, topic=LOG_TOPIC
    )
    spaced_df, compact_df = (
        result_df.filter(f"msg_id = {msg_id}").drop("msg_id") for msg_id in (2, 3)
    )
    assert_rows(compact_df, spaced_df.collect())
    display_rows = [
        ("display", pos, item)
        for pos, item in enumerate(["a,}", "b", 'c"', "7.0", None], start=1)
    ]
    other_rows = [("err", 0, None), ("page", 0, None), ("action", 1, "")]
    assert_rows(
        compact_df.select("target", "pos", "item"), [*display_rows, *other_rows]
    )
    assert all(
        '"is_new":"0"' in row.body and '"vc":2.0' in row.body
        for row in compact_df.collect()
    )


def test_page_view_counts_use_stored_fields_and_fall_back_to_body(house, run, tmp_path):
    payload = '{"common":{"mid":"m","vc":2.10},"page":{"last_page_id":"home","during_time":5},"ts":1740758400000}'
    run(LogSplit(house), payload, topic=LOG_TOPIC)
    pages_df = LogSplit(house).outputs.read()
    for null_col in ("body", "view"):
        warehouse = Warehouse(
            house.inputs,
            str(tmp_path / null_col / "tables"),
            str(tmp_path / null_col / "state"),
        )
        LogSplit(warehouse).outputs.write(
            pages_df.drop(null_col).selectExpr("*", f"NULL AS {null_col}"), 0
        )
        job = LayeredPageViewWindow(warehouse)
        job.start(availableNow=True).awaitTermination()
        assert_rows(
            job.result().select("vc", "uv_ct", "sv_ct", "pv_ct", "dur_sum"),
            [("2.10", 1, 0, 1, 5)],
        )


def test_versions_differing_by_trailing_zero_are_grouped_separately(house, run):
    views = [
        f'{{"common":{{"mid":"m","vc":{version}}},"ts":1740758400000}}'
        for version in ("2.1", "2.10", '"2.10"')
    ]
    assert_rows(
        run(PageViewWindow(house), *views, topic=LOG_TOPIC).select("vc", "pv_ct"),
        [("2.1", 1), ("2.10", 2)],
    )


def test_payment_window_bounds_are_inclusive_when_payments_arrive_first(house, run):
    job = PaymentSuccessFact(house)
    payment_offsets = {1: -5_001, 2: -5_000, 3: 1_800_000, 4: 1_800_001}
    paid_fields = {
        "before": {"payment_status": "1601"},
        "payment_status": "1602",
        "payment_type": "1101",
    }
    run(
        job,
        *(
            make_cdc_payload("payment_info", "u", ms, id=n, order_id=n, **paid_fields)
            for n, ms in payment_offsets.items()
        ),
    )
    orders = [
        make_cdc_payload(table, "c", 0, id=n, order_id=n)
        for table in ("order_detail", "order_info")
        for n in payment_offsets
    ]
    assert_rows(
        run(job, *orders).select("order_id", "payment_type_name"),
        [("2", "wallet"), ("3", "wallet")],
    )


def test_any_change_advances_event_time_and_late_payment_retracts_alert(house, run):
    job = UnpaidOrderAlerts(house)
    payment = make_cdc_payload(
        "payment_info",
        "u",
        5,
        {"payment_status": "1601"},
        id=9,
        order_id=1,
        payment_status="1602",
    )
    assert (
        run(
            job,
            make_cdc_payload("order_info", "c", 0, id=1),
            make_cdc_payload("other", "c", HOUR_MS // 2, id=1),
        ).count()
        == 0
    )
    assert run(job, make_cdc_payload("other", "c", HOUR_MS // 2 + 1, id=1)).count() == 1
    assert run(job, payment).count() == 0


def test_comment_rating_lookup_uses_dictionary_at_processing_time(house, folder, run):
    run(
        CommentFact(house),
        make_cdc_payload("comment_info", "c", 0, id=1, appraise="1201"),
    )
    folder.store(
        "dim_base_dic", [{"dic_code": "1201", "info": {"dic_name": "renamed"}}]
    )
    comments_df = run(
        CommentFact(house),
        make_cdc_payload("comment_info", "c", 1, id=2, appraise="1201"),
    )
    assert_rows(
        comments_df.select("id", "appraise_name"), [("1", "pleased"), ("2", "renamed")]
    )


def test_wide_messages_include_all_order_fields_and_are_moderated_once(house, run):
    job = CommentModeration(house, from_all_pairs=True)
    comment = make_cdc_payload(
        "comment_info", "c", 0, id=1, order_id=7, comment_txt="{fine}"
    )
    run(job, comment, make_cdc_payload("order_info", "c", 0, id=7, gift_wrap="yes"))
    run(job, comment)
    messages = [json.loads(row.value) for row in job.widened.topic.read().collect()]
    assert [
        (message["info_id"], message["info_gift_wrap"]) for message in messages
    ] == [("7", "yes")] * 2
    assert_rows(job.topic.history().select("msg", "violation_grade"), [("{fine}", "")])


def test_approximate_dedup_scales_past_expected_keys_and_keeps_state_across_restarts(
    house, run
):
    job = ApproximateCommentDedup(house, expected_keys=10, shards=1)
    count = 6_000
    comments = [
        make_cdc_payload("comment_info", "c", n, id=n, order_id=2**62 + 1)
        for n in range(count)
    ]
    run(
        job,
        make_cdc_payload("order_info", "c", 0, id=2**62 + 1),
        *comments[:4_000],
        *comments[:50],
    )
    assert ApproximateCommentDedup(house, expected_keys=10**9).shards == 4_000
    # The shard count is fixed on the first run; a different value on restart is ignored.
    deduped_rows = run(
        ApproximateCommentDedup(house, expected_keys=10, shards=5), *comments
    ).collect()
    assert {row.order_id for row in deduped_rows} == {2**62 + 1}
    assert 0.99 * count <= len(deduped_rows) == len({row.ts_ms for row in deduped_rows})


def test_closed_windows_are_emitted_once_and_never_updated(house, run):
    job = WatermarkedPageCounts(house, delay_seconds=5)

    def run_batch(*offsets):
        return run(
            job, *(make_log_payload("m", ms) for ms in offsets), topic=LOG_TOPIC
        ).select("stt", "pv_ct")

    assert_rows(run_batch(0, 14_999), [])
    assert_rows(run_batch(9_999, 15_000), [("2025-03-01 00:00:00", 2)])
    job.end_input()
    expected = [
        ("2025-03-01 00:00:00", 2),
        ("2025-03-01 00:00:10", 2),
        ("2025-03-02 00:00:00", 1),
    ]
    assert_rows(run_batch(1, DAY_MS), expected)


def test_rate_limit_does_not_drop_on_time_views(spark, house, folder):
    for step in range(5):
        folder.deliver(LOG_TOPIC, [make_log_payload("m", 20_000 * step)])
    rate_limited_inputs = Inputs(spark, str(folder), {"maxFilesPerTrigger": "1"})
    job = WatermarkedPageCounts(
        Warehouse(rate_limited_inputs, house.output.root, house.state)
    )
    job.run_to_end()
    assert_rows(job.result().select("pv_ct"), [(1,)] * 5)
