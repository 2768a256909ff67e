from decimal import Decimal
from hashlib import md5

import pytest

from tests.messages import MIDNIGHT_MS
from tillhouse.functions import clock, fields, hexadecimal, keys, text


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected value."""

    def assert_expression(
        expression: str, cases: dict, input_type: str = "string"
    ) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {input_type}"
        )
        assert dict(input_df.selectExpr("x", expression).collect()) == cases

    return assert_expression


def _md5(value: str) -> str:
    return md5(value.encode()).hexdigest()


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME}", "100%_", "line\nfeed", '"']
)
def test_quoted_string_round_trips(spark, value):
    assert spark.sql(f"SELECT {fields.quote(value)}").first()[0] == value


def test_parses_integers(check):
    invalid = dict.fromkeys(["", "+1", " 1", "1\n", "1.0", "１", str(2**63), None])
    check(
        fields.whole_number("x"),
        {"007": 7, "-3": -3, str(2**63 - 1): 2**63 - 1, **invalid},
    )


def test_amounts_round_half_up_to_cents(check):
    invalid = dict.fromkeys(["1e3", "5.", ".5", "1,00", "NaN", "99999999999999.995"])
    valid = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499": Decimal("1.00"),
        "7": Decimal(7),
    }
    check(fields.amount("x"), valid | invalid)


def test_parses_time_fields(check):
    invalid = [
        "1740758400",
        "2025-03-01",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "0000-00-00 00:00:00",
    ]
    valid = {str(MIDNIGHT_MS): MIDNIGHT_MS, "2025-03-01 00:00:01": MIDNIGHT_MS + 1000}
    check(clock.time_field("x"), valid | dict.fromkeys(invalid))
    check(
        clock.lenient_time_field("x"),
        {"1740758400": MIDNIGHT_MS, "2025-03-01": MIDNIGHT_MS, "2025-03-01 ": None},
    )


def test_local_times_ignore_session_time_zone_dst_gap(check):
    in_dst_gap_ms = MIDNIGHT_MS + 8 * clock.DAY_MS + 150 * clock.MINUTE_MS
    check(clock.time_field("x"), {"2025-03-09 02:30:00": in_dst_gap_ms})
    check(
        clock.format_local_datetime("x"),
        {in_dst_gap_ms: "2025-03-09 02:30:00", MIDNIGHT_MS - 1: "2025-02-28 23:59:59"},
        "bigint",
    )


def test_day_and_window_boundaries(check):
    check(
        clock.compact_day(clock.to_local_date("x")),
        {MIDNIGHT_MS - 1: "20250228", MIDNIGHT_MS: "20250301"},
        "bigint",
    )
    check(
        clock.window_start("x", 10_000),
        {9_999: 0, 10_000: 10_000, -1: -10_000},
        "bigint",
    )


def test_text_validation_and_stripping(check):
    check(text.is_blank("x"), {None: True, "": True, " \t\n": True, "　": False})
    check(
        text.is_allowed("x"),
        {
            "好a1，[]": True,
            "ok\n": False,
            "a b": False,
            "a.": False,
            "": False,
            None: False,
        },
    )
    check(text.strip("x"), {"　\t a b \n": "a b", " ": ""})


def test_text_transformations(check):
    check(text.upper_first("x"), {"abc": "Abc", "éa": "éa", "": "", None: None})
    check(text.lower_first("x"), {"ABC": "aBC", "Éa": "Éa"})
    check(text.append_to_json_list("x", "'b'"), {'["a"]': '["a","b"]', None: '["b"]'})


def test_row_keys(check):
    parts = ("x", "'7'")
    check(keys.RowKeySpec(parts, separator="_").expression(), {"a": "a_7", None: "_7"})
    check(
        keys.RowKeySpec(parts, hashed_fields=("x",)).expression(),
        {"a": _md5("a") + "7", None: _md5("") + "7"},
    )
    check(
        keys.RowKeySpec(parts, separator="_", hash_whole=True).expression(),
        {"a": _md5("a_7")},
    )
    with pytest.raises(ValueError):
        keys.RowKeySpec(("a",), hashed_fields=("b",))


def test_overrides_take_precedence_over_hash_buckets(check):
    check(
        keys.hash_bucket("x", 128, {"hot": "9001"}),
        {"HOT": "9001", "a": f"{int(_md5('a')[-3:], 16) % 128:04d}"},
    )


def test_safe_name_prevents_path_traversal(check):
    check(
        keys.safe_name("x"),
        {"dim_sku": "dim_sku", "../up": "md5_" + _md5("../up"), "": "md5_" + _md5("")},
    )


def test_splits_receipt_data_into_complete_hex_words(check):
    first, second = "A" * 64, "b" * 64
    cases = {
        f"0x{first}{second}123": [f"0x{first}", f"0x{second}"],
        "0x12": [],
        "": [""],
        "12": ["12"],
        None: [None],
    }
    check(hexadecimal.split_hex_words("x"), cases)


def test_word_values_are_exact_up_to_38_digits(check):
    max_value = 10**38 - 1
    valid = {
        f"0x{max_value:064x}": max_value,
        f"0x{2**64 + 171:064X}": 2**64 + 171,
        f"{max_value:050d}": max_value,
        None: 0,
    }
    invalid = [
        f"0x{max_value + 1:064x}",
        f"0x{2**128:064x}",
        "0x" + "f" * 64,
        str(max_value + 1),
        "0xzz",
        "-1",
        "",
    ]
    check(hexadecimal.word_to_decimal("x"), valid | dict.fromkeys(invalid))
    scaled = {
        Decimal(1): Decimal("1e-18"),
        Decimal(max_value): Decimal("9" * 20 + "." + "9" * 18),
    }
    check(hexadecimal.shift_decimal_point("x"), scaled, "decimal(38,0)")
