"""Test column functions on hand-picked values. The malformed strings are synthetic."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import transform

from starmart.functions.csv import split_fields, unquote
from starmart.functions.dates import hour_start, parse_date, parse_iso_date, week_start
from starmart.functions.keys import composite_key, date_key, hash_key
from starmart.functions.numbers import (
    HOURS,
    MONEY,
    money,
    or_zero,
    parse_decimal,
    parse_id,
)
from starmart.functions.text import single_line, trim_lower, trim_upper
from starmart.periods import month_ends


@pytest.fixture
def check(frame):
    def assert_outputs(function, expected: dict, data_type: str = "STRING") -> None:
        df = frame(f"value {data_type}", [(value,) for value in expected])
        results = [row[0] for row in df.select(function("value")).collect()]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_outputs


def test_trimming_removes_only_spaces_and_case_conversion_is_unicode_aware(check):
    check(
        trim_upper,
        {
            " é ": "É",
            "\tf ": "\tF",
            "\xa0m": "\xa0M",
            "straße": "STRASSE",
            "  ": "",
            None: None,
        },
    )
    check(trim_lower, {" ŁUK  AS ": "łuk  as", "I": "i"})


def test_single_line_replaces_each_line_break_with_one_space(check):
    check(single_line, {"a\r\nb\rc\nd": "a b c d", "\n\n": "  "})


def test_parse_date_handles_manually_entered_dates(check):
    valid = [
        "2024-02-10",
        "\t2024-2-10\n",
        "2024-02-10 23:30:00-05:00",
        "2024-02-10Tanything\nat all",
    ]
    invalid = [
        "2023-02-29",
        "2024-13",
        "10.02.2024",
        "2024-02 10",
        "2024-02-100",
        "+2024-02-10",
        "12024-02-10",
    ]
    invalid += [
        "0000-01-01",
        "\xa02024-02-10",
        "２０２４-02-10",
        "2024-",
        "today",
        "",
        None,
    ]
    partial = {"2024": date(2024, 1, 1), "2024-2 ": date(2024, 2, 1)}
    check(
        parse_date,
        {
            **dict.fromkeys(valid, date(2024, 2, 10)),
            **partial,
            **dict.fromkeys(invalid),
        },
    )


def test_parse_iso_date_requires_strict_format(check):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29T1", "2024-02-29 x"], date(2024, 2, 29)
    )
    check(
        parse_iso_date,
        {
            **valid,
            **dict.fromkeys(["2024-2-29", "2024-02", "2024-02-29\n", "2024-02-30"]),
        },
    )


def test_parse_decimal_handles_manually_entered_amounts(check):
    valid = {
        " +1.005\t": "1.01",
        "-1.005": "-1.01",
        ".5": "0.5",
        "5.": "5",
        "9.3281E+03": "9328.1",
        "9999999999.994": "9999999999.99",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "7": "7",
        "1" + "0" * 60 + "e-60": "1",
        "0." + "0" * 60 + "1e61": "1",
        "1e-999999999999": "0",
        "0e999999999999": "0",
    }
    invalid = [
        "9999999999.995",
        "1e999999999999",
        "1,000",
        "¤5",
        "5k",
        "NaN",
        "1e",
        ".",
        "1.2.3",
        "- 1",
        "٣",
        "",
        None,
    ]
    expected = {
        text: Decimal(number) for text, number in valid.items()
    } | dict.fromkeys(invalid)
    check(lambda column: parse_decimal(column, MONEY), expected)


def test_parse_id_accepts_only_unsigned_digits_within_bigint_range(check):
    check(
        parse_id,
        {
            "007": 7,
            str(2**63 - 1): 2**63 - 1,
            **dict.fromkeys([str(2**63), "-1", "+1", "1.0", "1\n", ""]),
        },
    )


def test_money_rounds_half_away_from_zero(check):
    check(
        money,
        {"100.005": Decimal("100.01"), "-0.005": Decimal("-0.01")},
        "DECIMAL(13,4)",
    )


def test_or_zero_preserves_data_type(frame):
    filled = frame("value DECIMAL(10,2)", [(None,)]).select(or_zero("value", HOURS))
    assert (filled.dtypes[0][1], filled.first()[0]) == (HOURS, 0)


def test_calendar_functions(check):
    check(date_key, {"2024-02-10": 20240210, "0001-01-01": 10101, None: None}, "DATE")
    check(
        week_start,
        {"2023-12-31": date(2023, 12, 25), "2024-01-01": date(2024, 1, 1)},
        "DATE",
    )
    assert month_ends(date(2024, 3, 15), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(check):
    check(
        hour_start, {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2)}, "TIMESTAMP_NTZ"
    )


def test_hash_key_is_sha256_of_string_value(check):
    check(hash_key, {1: hashlib.sha256(b"1").hexdigest(), None: None}, "BIGINT")


def test_composite_key_is_stable(frame):
    key = (
        frame("id INT, code STRING", [(1, "A")])
        .select(composite_key("id", "code"))
        .first()[0]
    )
    assert key == hashlib.sha256(b"1:11:A").hexdigest()


def test_composite_key_avoids_collisions_on_ambiguous_inputs(frame):
    parts = [None, "", "-", "a", "1:a", "a1:", "0:", "1:-"]
    df = frame("a STRING, b STRING", [(a, b) for a in parts for b in parts])
    keys = {row[0] for row in df.select(composite_key("a", "b")).collect()}
    assert len(keys - {None}) == len(parts) ** 2


def test_csv_line_parsing(check):
    valid = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        '"' + 'x""' * 50_000 + '",y': ['x"' * 50_000, "y"],
        '"a",' * 50_000: ["a"] * 50_000 + [""],
    }
    invalid = ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"""', None]
    check(
        lambda line: transform(split_fields(line), unquote),
        valid | dict.fromkeys(invalid),
    )
