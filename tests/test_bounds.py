"""Boundary tests with hand-computed results for jobs that are otherwise only checked against reference SQL."""

from decimal import Decimal

import pytest

from tests.comparing import assert_rows
from tests.messages import MIDNIGHT_MS, make_cdc_payload, make_log_payload
from tillhouse.functions.clock import DAY_MS, HOUR_MS
from tillhouse.plans.audits.fact_losses import lookup_miss_audit, unpaired_order_lines
from tillhouse.plans.comments.texts import banned_word_hits
from tillhouse.plans.facts.as_of import order_line_buyer_as_of
from tillhouse.plans.facts.cart_changelog import CartLakeChangelog
from tillhouse.plans.facts.carts import CartLake
from tillhouse.plans.facts.line_outcomes import OrderCancelFact
from tillhouse.plans.facts.refunds import RefundPaidFact, RefundRequestFact
from tillhouse.plans.reports.attribution import order_traffic_attribution
from tillhouse.plans.reports.local_days import compute_local_day_totals
from tillhouse.plans.windows.users import UserLoginWindow
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC
from tillhouse.streaming.jobs import Warehouse

# Event-time gap by order ID. The join interval is +/- 30 min 5 s inclusive, so one more millisecond falls outside it.
GAPS_MS = {1: -1_805_001, 2: -1_805_000, 3: 1_805_000, 4: 1_805_001}


def make_order_payloads(order_id, offset_ms=0, order=None, **line_fields):
    detail = make_cdc_payload(
        "order_detail", "c", offset_ms, id=order_id, order_id=order_id, **line_fields
    )
    return [
        detail,
        make_cdc_payload("order_info", "c", offset_ms, id=order_id, **order or {}),
    ]


def status(order_id, offset_ms, old, new, **fields):
    return make_cdc_payload(
        "order_info",
        "u",
        offset_ms,
        {"order_status": old},
        id=order_id,
        order_status=new,
        **fields,
    )


@pytest.fixture
def codes(folder):
    folder.store(
        "dim_base_dic",
        [{"dic_code": code, "info": {"dic_name": code.upper()}} for code in "abc"],
    )


def test_cancel_fact_includes_only_unpaid_orders_within_join_interval(house, run):
    orders = [
        payload for order_id in range(1, 6) for payload in make_order_payloads(order_id)
    ]
    cancellations = [
        status(n, gap, "1001", "1003", operate_time="2025-03-04 23:59:59")
        for n, gap in GAPS_MS.items()
    ]
    lines_df = run(
        OrderCancelFact(house), *cancellations, *orders, status(5, 1, "1002", "1003")
    )
    assert_rows(
        lines_df.select("id", "date_id", "ts_ms"),
        [(str(n), "2025-03-04", MIDNIGHT_MS + GAPS_MS[n]) for n in (2, 3)],
    )


def test_refund_request_requires_known_codes_and_order_within_join_interval(
    house, run, codes
):
    refund_types = {**dict.fromkeys(GAPS_MS, "a"), 5: "unknown"}
    requests = [
        make_cdc_payload(
            "order_refund_info",
            "c",
            0,
            id=n,
            order_id=n,
            refund_type=refund_type,
            refund_reason_type="b",
        )
        for n, refund_type in refund_types.items()
    ]
    status_updates = [
        status(n, GAPS_MS.get(n, 0), "1002", "1005", province_id=10 + n)
        for n in refund_types
    ]
    facts_df = run(RefundRequestFact(house), *requests, *status_updates)
    actual_df = facts_df.select(
        "id", "province_id", "refund_type_name", "refund_reason_type_name"
    )
    assert_rows(actual_df, [("2", "12", "A", "B"), ("3", "13", "A", "B")])


def test_refund_payment_requires_request_for_same_sku_and_order_within_join_interval(
    house, run, codes
):
    payloads = []
    for n in range(1, 6):
        row = {"before": {"refund_status": "x"}, "id": n, "order_id": n}
        payment_fields = {
            "refund_status": "1602",
            "payment_type": "c",
            "total_amount": "1.005",
        }
        payloads += [
            make_cdc_payload(
                "refund_payment", "u", 0, **row, sku_id=1, **payment_fields
            ),
            make_cdc_payload(
                "order_refund_info",
                "u",
                0,
                **row,
                sku_id=1 if n < 5 else 2,
                refund_status="0705",
                refund_num=n,
            ),
            status(n, GAPS_MS.get(n, 0), "1005", "1006", user_id=7),
        ]
    facts_df = run(RefundPaidFact(house), *payloads).select(
        "id", "user_id", "refund_num", "refund_amount"
    )
    assert_rows(facts_df, [(str(n), "7", n, Decimal("1.01")) for n in (2, 3)])


def test_cart_lake_and_changelog_ignore_nulls_deletes_and_stale_values(house, run):
    job = CartLakeChangelog(house)
    run(
        job,
        make_cdc_payload("cart_info", "c", 5, id=1, sku_num=1),
        make_cdc_payload("cart_info", "u", 4, id=1, sku_num=9),
    )
    next_batch = [
        make_cdc_payload("cart_info", "u", 3, id=1, sku_name="late"),
        make_cdc_payload("cart_info", "d", 9, id=1, sku_num=0),
    ]
    changelog_df = run(
        job, *next_batch, make_cdc_payload("cart_info", "u", DAY_MS, id=1, sku_num=2)
    )
    columns = ("ds", "sku_num", "sku_name")
    initial = ("20250301", 1, None)
    updated = ("20250301", 1, "late")
    next_day = ("20250302", 2, None)
    assert_rows(CartLake(house).result().select(*columns), [updated, next_day])
    actual_df = changelog_df.selectExpr(
        f"(version_ms - {MIDNIGHT_MS}) DIV 60000", "row_kind", *columns
    )
    assert_rows(
        actual_df,
        [
            (2, "+I", *initial),
            (5, "-U", *initial),
            (5, "+U", *updated),
            (9, "+I", *next_day),
        ],
    )
    assert job.since(MIDNIGHT_MS + 5 * 60_000).count() == 3


def test_returning_user_requires_eight_day_login_gap(house, run):
    def process_logins(*user_days):
        views = [make_log_payload("m", day * DAY_MS, uid=uid) for uid, day in user_days]
        return run(UserLoginWindow(house), *views, topic=LOG_TOPIC).select(
            "cur_date", "back_ct", "uu_ct"
        )

    unchanged_rows = [("2025-03-01", 0, 2), ("2025-03-08", 0, 1)]
    assert_rows(
        process_logins(("a", 0), ("a", 7), ("b", 0), ("b", 8)),
        [*unchanged_rows, ("2025-03-09", 1, 1)],
    )
    assert_rows(
        process_logins(("b", 1)),
        [*unchanged_rows, ("2025-03-02", 0, 1), ("2025-03-09", 0, 1)],
    )


def test_attribution_uses_inclusive_one_day_lookback_window(spark, folder):
    view_offsets = {"1": -DAY_MS - 1, "2": -DAY_MS, "3": 0, "4": 1}
    search = {
        "page_id": "list",
        "last_page_id": "search",
        "item_type": "keyword",
        "item": "kettle",
    }
    anonymous_view = make_log_payload("3", -2 * DAY_MS, page={"page_id": "home"})
    folder.deliver(
        LOG_TOPIC,
        [
            anonymous_view,
            *(
                make_log_payload(uid, ms, uid=uid, page=search)
                for uid, ms in view_offsets.items()
            ),
        ],
    )
    folder.deliver(
        CHANGE_TOPIC,
        [
            payload
            for uid in view_offsets
            for payload in make_order_payloads(uid, order={"user_id": uid})
        ],
    )
    attribution_df = order_traffic_attribution(spark, str(folder)).select(
        "order_id", "session_id", "entry_page", "phrase"
    )
    unattributed_rows = [(order_id, None, None, None) for order_id in "14"]
    assert_rows(
        attribution_df,
        [("2", 3, "list", "kettle"), ("3", 1, "home", "kettle"), *unattributed_rows],
    )


def test_local_day_has_25_hours_on_dst_fall_back(house, folder):
    def make_warehouse(zone):
        return Warehouse(house.inputs, house.output.root, house.state, zone)

    # 2025-02-23 starts at 23:00 UTC on the previous day, and the 02:00 local hour occurs twice.
    start = 1_740_265_200_000 - MIDNIGHT_MS
    offsets = [-1, 0, 2 * HOUR_MS, 3 * HOUR_MS, 25 * HOUR_MS - 1, 25 * HOUR_MS]
    folder.deliver(
        LOG_TOPIC,
        [make_log_payload("m", start + ms, is_new="1", uid="u") for ms in offsets[1:]],
    )
    carts = [
        make_cdc_payload("cart_info", "c", start + ms, id=1, user_id=1)
        for ms in offsets[1:5]
    ]
    times = {1: "2025-02-23 23:59:59", 2: MIDNIGHT_MS + start, 3: "unreadable"}
    orders = [
        payload
        for n, time in times.items()
        for payload in make_order_payloads(n, create_time=time, split_total_amount=2)
    ]
    folder.deliver(CHANGE_TOPIC, carts + orders)
    compute_local_day_totals(make_warehouse("Africa/Casablanca"))
    folder.deliver(LOG_TOPIC, [make_log_payload("m", start + offsets[0], is_new="1")])
    expected = [
        ("2025-02-22", MIDNIGHT_MS + start - DAY_MS, 1, 1, 1, 0, 0, 0, 0, 0),
        ("2025-02-23", MIDNIGHT_MS + start, 4, 1, 0, 1, 0, 1, 2, 4),
        ("2025-02-24", MIDNIGHT_MS + start + 25 * HOUR_MS, 1, 1, 0, 1, 0, 0, 0, 0),
    ]
    assert_rows(compute_local_day_totals(make_warehouse("Africa/Casablanca")), expected)
    for zone, expected_error in {
        "Europe/Paris": "must stay in it",
        "Middle/Earth": "no time zone",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            compute_local_day_totals(make_warehouse(zone))


def test_as_of_join_uses_buyer_level_at_order_time(spark, folder):
    level_changes = [
        make_cdc_payload("user_info", op, ms, id=1, user_level=op)
        for op, ms in (("c", 10), ("u", 20), ("d", 30))
    ]
    orders = [
        payload
        for ms in (9, 10, 19, 20, 30)
        for payload in make_order_payloads(ms, ms, order={"user_id": 1})
    ]
    folder.deliver(CHANGE_TOPIC, orders + level_changes)
    lines_df = order_line_buyer_as_of(spark, str(folder)).select("id", "user_level")
    assert_rows(
        lines_df, [("9", None), ("10", "c"), ("19", "c"), ("20", "u"), ("30", None)]
    )


def test_audits_report_unmatched_lines_and_unknown_codes(spark, folder, codes):
    details = [
        make_cdc_payload("order_detail", "c", 0, id=n, order_id=n) for n in (1, 2, 3)
    ]
    orders = [
        make_cdc_payload("order_info", "c", ms, id=n)
        for n, ms in ((1, 10_000), (2, -10_001), (2, 50_000))
    ]
    comments = [
        make_cdc_payload("comment_info", "c", ms, id=ms, appraise=code)
        for ms, code in enumerate(["a", "z", None, "z"])
    ]
    folder.deliver(CHANGE_TOPIC, details + orders + comments)
    assert_rows(
        unpaired_order_lines(spark, str(folder)).select("id", "gap_ms"),
        [("2", 10_001), ("3", None)],
    )
    expected_miss = (
        "dim_base_dic",
        "z",
        "comment_info",
        "appraise",
        2,
        MIDNIGHT_MS + 1,
        MIDNIGHT_MS + 3,
    )
    assert_rows(lookup_miss_audit(spark, str(folder)), [expected_miss])


def test_banned_word_counts_use_longest_match_and_skip_deleted_comments(spark, folder):
    folder.store("word_files", [{"object_name": "a.txt", "body": "ab,abc,x"}])
    texts = {1: "abc ab ab", 2: "ab", 3: "x"}
    comments = [
        make_cdc_payload("comment_info", "c", 0, id=n, user_id=7, comment_txt=text)
        for n, text in texts.items()
    ]
    folder.deliver(
        CHANGE_TOPIC, [*comments, make_cdc_payload("comment_info", "d", 1, id=3)]
    )
    assert_rows(
        banned_word_hits(spark, str(folder)),
        [("ab", 3, 2, 1), ("abc", 1, 1, 1), ("x", 0, 0, 0)],
    )
