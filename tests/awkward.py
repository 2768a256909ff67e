"""A small synthetic edge-case dataset for the tests, including deliberately corrupted payloads.

Keys are heavily skewed, timestamps fall on and just past every boundary, values are often missing or
unparseable, 10% of the messages are duplicated, and all messages arrive in random order.
"""

import json
import random
import re

from tests.messages import MIDNIGHT_MS, InputFolder
from tillhouse.functions.clock import DAY_MS
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC

_SMALL_OFFSETS_MS = [0, 0, 0, 1, 999, 5_000, 5_001, 10_000, 10_001]
_LARGE_OFFSETS_MS = [
    60_000,
    60_001,
    1_800_000,
    1_800_001,
    1_805_000,
    1_805_001,
    DAY_MS,
    DAY_MS + 1,
]

_AMOUNTS = [
    "10.00",
    "10.00",
    12.5,
    "0.005",
    "-3.20",
    12345678.91,
    "1e3",
    "1,00",
    " 5",
    "100000000000000",
    None,
]
_COUNTS = [1, 2, 3, "4", -1, "1.0", "2\n", "99999999999999999999", None]
_TIMES = [
    MIDNIGHT_MS - 1,
    str(MIDNIGHT_MS),
    "2025-03-09 02:30:00",
    "2025-02-30 10:00:00",
    "2025-03-01",
    1740758400,
]
_TIMES += ["0000-00-00 00:00:00", "2025-3-1 1:00:00", None]
_USERS = [1, 2, 3, "3", 4, "", None]
_SKUS = [1, 2, 10, "01", 999999, None]
_TEXTS = [
    "",
    " ",
    "fine",
    "bad,word",
    "a,evil,,",
    "evildoer evil",
    "x, evil",
    "坏蛋糕，好",
    "a.c,abc",
    "🎁a.c",
    "ok\n",
]
_TEXTS += ['he said "n":1.50, then left}', None]
_ORDER_STATUSES = [
    "1001",
    "1001",
    "1001",
    "1002",
    "1003",
    "1003",
    "1004",
    "1005",
    "1005",
    "1006",
    "1006",
    "x",
    None,
]
_PAYMENT_TYPES = ["1101", "1101", "1102", "1104", "1199", None]

# Per source table: the number of CDC events to generate and the candidate values for each field.
_TABLES = {
    "order_info": (
        420,
        {
            "user_id": _USERS,
            "province_id": [1, 2, 999, None],
            "order_status": _ORDER_STATUSES,
            "total_amount": _AMOUNTS,
            "consignee": ["A", "B", None],
            "operate_time": _TIMES,
        },
    ),
    "order_detail": (
        200,
        {
            "sku_id": _SKUS,
            "sku_num": _COUNTS,
            "order_price": _AMOUNTS,
            "split_total_amount": _AMOUNTS,
            "split_activity_amount": _AMOUNTS,
            "split_coupon_amount": _AMOUNTS,
            "create_time": _TIMES,
        },
    ),
    "order_detail_activity": (
        80,
        {"activity_id": [1, 2, None], "activity_rule_id": [5, 6]},
    ),
    "order_detail_coupon": (80, {"coupon_id": [1, 7, None]}),
    "payment_info": (
        160,
        {
            "payment_status": ["1601", "1602", "1602", None],
            "payment_type": _PAYMENT_TYPES,
            "callback_time": _TIMES,
        },
    ),
    "order_refund_info": (
        200,
        {
            "sku_id": [1, 1, 1, 2, None],
            "refund_status": ["0701", "0705", "0705"],
            "refund_type": ["1501", "1502", "1599"],
            "refund_reason_type": ["1301", "9004"],
            "refund_num": _COUNTS,
            "refund_amount": _AMOUNTS,
            "create_time": _TIMES,
        },
    ),
    "refund_payment": (
        140,
        {
            "sku_id": [1, 1, 1, 2, None],
            "refund_status": ["1601", "1602", "1602"],
            "payment_type": _PAYMENT_TYPES,
            "total_amount": _AMOUNTS,
            "callback_time": _TIMES,
        },
    ),
    "cart_info": (
        140,
        {
            "user_id": _USERS,
            "sku_id": _SKUS,
            "sku_num": _COUNTS,
            "operate_time": _TIMES,
        },
    ),
    "comment_info": (
        120,
        {
            "user_id": _USERS,
            "sku_id": _SKUS,
            "appraise": ["1201", "1203", "1204", "0", None],
            "comment_txt": _TEXTS,
        },
    ),
    "user_info": (
        80,
        {
            "login_name": ["a", "a", None],
            "user_level": ["1", "1", "2"],
            "email": ["x", "y"],
        },
    ),
    "sku_info": (
        60,
        {"sku_name": ["p", "q", None], "price": _AMOUNTS, "tm_id": [1, None]},
    ),
    "base_dic": (12, {"dic_name": ["renamed", "other", None]}),
    "coupon_use": (40, {"coupon_id": [1, 2, None], "coupon_status": ["1401", "1402"]}),
    "Odd/table=é": (4, {"a b": [1, None], "a": [2]}),
}

_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    "plain text",
    '{"ddl":"ALTER"}',
    '{"source":{"table":""},"op":"c"}',
]
_INVALID_PAYLOADS += [
    '{"source":{"table":"t"},"op":"t"}',
    '{"source":{"table":"t"},"op":"c","ts_ms":1740758400,"after":{"id":1}}',
    '{"source":{"table":"t"},"op":"u","ts_ms":1740758400000,"before":{"id":1},"after":{"other":1}}',
    '{"common":{"mid":""},"ts":1740758400000}',
    '{"common":{"mid":"m"},"ts":1740758400}',
    '{"common":{"mid":"m"},"ts":"soon"}',
    '{"common":{"mid":"m"},"ts":1740758400000,"page":{"page_id":"ho',
]

_RULES = [
    (
        "dim",
        "r",
        "user_info",
        None,
        "dim_user",
        "id,login_name,user_level, email",
        "id",
        -DAY_MS,
    ),
    ("dim", "r", "sku_info", None, "dim_sku", "sku_name", "id", -DAY_MS),
    ("dim", "r", "Odd/table=é", None, "../Odd sink", "a b,a,,a", "id", -DAY_MS),
    (
        "dim",
        "r",
        "coupon_use",
        None,
        "dim_coupon",
        "coupon_status,coupon_id",
        "coupon_id",
        -DAY_MS,
    ),
    ("dim", "u", "sku_info", None, "dim_sku", "id,price", "id", 0),
    ("dim", "c", "base_dic", None, "dim_dic", None, "dic_code", 0),
    ("dim", "d", "cart_info", None, "dim_cart", "id", "id", 0),
    ("dim", "c", "base_dic", None, "dim_dic", "dic_name", "dic_code", 1),
    (
        "dim",
        "r",
        "order_detail_coupon",
        None,
        "dim_coupon",
        "coupon_id",
        "coupon_id",
        -DAY_MS,
    ),
    ("fact", "r", "coupon_use", "insert", "fact_coupon", "id,coupon_id", None, -DAY_MS),
    ("fact", "r", "Odd/table=é", "update", "", "a b,a", None, -DAY_MS),
    ("fact", "c", "cart_info", "delete", "fact_removal", None, None, 0),
    ("fact", "d", "coupon_use", "insert", "fact_coupon", "id", None, 7 * DAY_MS),
    (
        "fact",
        "u",
        "coupon_use",
        "insert",
        "fact_backdated",
        "coupon_status",
        None,
        DAY_MS,
    ),
    ("fact", "d", "cart_info", "delete", "fact_removal", None, None, 8 * DAY_MS),
    ("fact", "r", "user_info", "bootstrap", "fact_never", "id", None, -DAY_MS),
    ("other", "r", "user_info", None, "ignored", "id", "id", 0),
    ("dim", "x", "user_info", None, "ignored", "id", "id", 0),
    ("dim", "d", "user_info", None, None, "id", "id", 0),
]


def _random_timestamp(rng: random.Random, key: int) -> int:
    offset = rng.choice(_SMALL_OFFSETS_MS if rng.random() < 0.7 else _LARGE_OFFSETS_MS)
    return (
        MIDNIGHT_MS
        + (0, 0, 1, 7, 8, 15)[key % 6] * DAY_MS
        + rng.choice([-1, 1]) * offset
    )


def _random_fields(rng: random.Random, choices: dict) -> dict:
    values = {name: rng.choice(options) for name, options in choices.items()}
    return {
        name: value
        for name, value in values.items()
        if value is not None or rng.random() < 0.5
    }


def _serialize_payload(rng: random.Random, payload: dict) -> str:
    json_options = rng.choice(
        [{"separators": (",", ":"), "ensure_ascii": False}, {"sort_keys": True}]
    )
    text = json.dumps(payload, **json_options)
    return (
        text.replace("_info", "\\u005finfo").replace("home", "h\\u006fme")
        if rng.random() < 0.1
        else text
    )


def _random_cdc_payload(rng: random.Random, table: str, choices: dict) -> str:
    order_id = 0 if rng.random() < 0.3 else rng.randrange(30)
    detail_id = order_id * 3 + rng.randrange(3)
    keys = {
        "id": detail_id,
        "order_id": order_id if rng.random() < 0.95 else None,
        "order_detail_id": detail_id,
    }
    if table in ("order_info", "user_info", "sku_info"):
        keys = {"id": order_id if table == "order_info" else rng.randrange(12)}
    elif table == "base_dic":
        keys = {"dic_code": rng.choice(["1101", "1102", "1199"])}
    op = rng.choice("rcccuuuuuud")
    before = keys | _random_fields(rng, choices) if op in "ud" else None
    after = (
        None
        if op == "d"
        else {} if rng.random() < 0.04 else keys | _random_fields(rng, choices)
    )
    ts_ms = rng.choice([int, int, str])(_random_timestamp(rng, order_id))
    source = {"db": "shop", "table": table, "server_id": 1}
    return _serialize_payload(
        rng,
        {"before": before, "after": after, "source": source, "op": op, "ts_ms": ts_ms},
    )


def _random_log_payload(rng: random.Random) -> str:
    device_id = 0 if rng.random() < 0.33 else rng.randrange(40)
    common = {
        "uid": _USERS,
        "vc": ["v1", None],
        "ch": ["web", "Web", "", None],
        "is_new": ["1", "1", "0", "2", None],
    }
    page = {
        "page_id": ["home", "good_detail", "good_detail", "cart", None],
        "last_page_id": ["home", "search", "login", "cart", "", None],
        "item": [
            "1",
            "2",
            "Red red-DRESS 连衣裙子",
            "衣裙 连衣 café５Ｇ",
            "🎁",
            "",
            None,
        ],
        "item_type": ["keyword", "sku_id"],
        "during_time": [0, 1500, "20", -7, "1.5", None],
    }
    display = {
        "item": ["1", "2", None],
        "item_type": ["sku_id", "sku_id", "activity"],
        "pos_id": [1, "01", 2, "x", None],
    }
    event = _random_fields(
        rng,
        {
            "page": [_random_fields(rng, page)] * 9 + [None],
            "start": [{"loading_time": rng.choice(_COUNTS)}, {}] + [None] * 10,
            "err": [{"error_code": rng.choice([9, 10, None])}, {}] + [None] * 8,
            "displays": [
                [_random_fields(rng, display) for _ in range(rng.randrange(4))],
                None,
            ],
            "actions": [[{"item": "3"}, None], None, None],
            "extra": ["{unknown", {"is_new": "1"}, None],
        },
    )
    ts = rng.choice([int, int, str])(
        _random_timestamp(rng, device_id + rng.choice([0, 0, 0, 1, 3]))
    )
    return _serialize_payload(
        rng,
        {
            "common": {"mid": f"m{device_id}", **_random_fields(rng, common)},
            **event,
            "ts": ts,
        },
    )


def _shuffle_messages(rng: random.Random, payloads: list[str]) -> list[str | None]:
    truncated = [
        text[: rng.randrange(1, len(text))] for text in rng.sample(payloads, 20)
    ]
    messages = (
        payloads
        + rng.choices(payloads, k=len(payloads) // 10)
        + truncated
        + _INVALID_PAYLOADS
    )
    return rng.sample(messages, len(messages))


def generate_edge_case_topics(seed: int = 0) -> dict[str, list[str | None]]:
    """Generate payloads for the CDC and log topics, in arrival order."""
    rng = random.Random(seed)
    cdc_payloads = [
        _random_cdc_payload(rng, table, choices)
        for table, (count, choices) in _TABLES.items()
        for _ in range(count)
    ]
    log_payloads = [_random_log_payload(rng) for _ in range(600)]
    return {
        CHANGE_TOPIC: _shuffle_messages(rng, cdc_payloads),
        LOG_TOPIC: _shuffle_messages(rng, log_payloads),
    }


def write_edge_case_tables(folder: InputFolder) -> None:
    """Write the routing rules and word lists for the edge-case topics to the input folder."""
    columns = (
        "kind",
        "op",
        "source_table",
        "source_type",
        "sink_table",
        "sink_columns",
        "sink_row_key",
    )
    rules = [
        {
            "seq": seq,
            "ts_ms": MIDNIGHT_MS + rule[-1],
            "sink_family": "info",
            **dict(zip(columns, rule)),
        }
        for seq, rule in enumerate(_RULES)
    ]
    folder.store("route_config", rules)
    word_files = {
        "a.txt": "evil\r\n　evildoer\t,word,,坏蛋\r\n蛋糕,a.c,evil",
        "b.TXT": "fine",
        "c.txt": None,
        "d.dic": "连衣\n 连衣裙 \r\n裙子\n衣裙\nred\n\n",
    }
    folder.store(
        "word_files",
        [{"object_name": name, "body": body} for name, body in word_files.items()],
    )


def generate_malformed_topics(seed: int = 0) -> dict[str, list[str]]:
    """Generate payloads that require a lenient JSON parser or contain values that do not match the schema.

    Parsers may interpret them differently, so there is no expected output, but no job may fail on them.
    """
    rng = random.Random(seed)
    invalid_values = [
        '"text"',
        '""',
        "[1,[2]]",
        '{"a":1,"a":{}}',
        "true",
        "-0",
        "1e999",
        "9" * 60,
        "9223372036854775807",
    ]
    invalid_values += [
        "-9223372036854775808",
        '"\\ud800"',
        '"\\u0000"',
        "NaN",
        "[" * 1200 + "]" * 1200,
        '["x",5,null]',
    ]

    def corrupt_payload(text: str) -> str:
        field_matches = list(
            re.finditer(
                r'"(\w+)": ?("[^"]*"|[-\w.]+|\{[^{}]*\}|\[[^\[\]]*\])|"(\w+)": ?', text
            )
        )
        field_matches += re.finditer(r'"(\w+)": ?("[^"]*"|[-\w.]+)', text)
        field = rng.choice([match for match in field_matches if match[1]])
        invalid_field = f'"{field[1]}":{rng.choice(invalid_values)}'
        corrupted = (
            text[: field.start()]
            + rng.choice([invalid_field, f"{field[0]},{invalid_field}"])
            + text[field.end() :]
        )
        return rng.choice(
            [corrupted] * 8 + [text.replace('"', "'"), text + " and more"]
        )

    topics = generate_edge_case_topics(seed)
    return {
        topic: [corrupt_payload(text) for text in payloads if text and len(text) > 150]
        for topic, payloads in topics.items()
    }
