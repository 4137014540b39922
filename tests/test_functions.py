"""Tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.functions import documents, text, times, trees, units


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each input in `cases` to its expected output."""

    def assert_cases(function, data_type: str, cases: dict) -> None:
        result_df = frame(f"value {data_type}", [(value,) for value in cases]).select(
            "value", function(col("value"))
        )
        assert dict(result_df.collect()) == cases

    return assert_cases


def test_strip_removes_all_unicode_whitespace(check):
    check(
        text.strip,
        "string",
        {"\u3000 多 云\xa0\t\n": "多 云", "  ": "", "\u200b": "\u200b", None: None},
    )


def test_drop_last_character_removes_one_code_point(check):
    check(
        text.drop_last_character,
        "string",
        {"12℃": "12", "12": "1", "甲𠮷": "甲", "": "", None: None},
    )


def test_number_parsers_return_null_for_invalid_input(check):
    check(
        text.parse_integer,
        "string",
        {"-3": -3, "+07": 7, "1.5": None, "": None, "1e3": None, "9" * 12: None},
    )
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x1p3", "1e999", "trace", "", "."]
    )
    check(
        text.parse_decimal,
        "string",
        {"0": 0.0, "-.5": -0.5, "2.": 2.0, "1e-05": 1e-5, **invalid},
    )


def test_plain_number_uses_shortest_form_without_exponent(check):
    cases = {
        0.0: "0.0",
        29.88: "29.88",
        1e-5: "0.00001",
        1e7: "10000000.0",
        0.1 + 0.2: "0.30000000000000004",
    }
    check(text.plain_number, "double", cases)


def test_parse_date_requires_hyphens_and_valid_calendar_date(check):
    invalid = dict.fromkeys(
        [
            "2013-02-29",
            "2013/02/01",
            "2013-02",
            "2013-02-01T00",
            "13-2-1",
            "0000-01-01",
            "2013-2-1\n",
        ]
    )
    check(
        times.parse_date,
        "string",
        {"2012-02-29": date(2012, 2, 29), "2013-2-3": date(2013, 2, 3), **invalid},
    )


def test_timestamp_functions_preserve_wall_clock_time(check):
    dst_gap_time = datetime(2013, 3, 10, 2, 30)
    check(
        times.parse_time,
        "string",
        {
            "2013-03-10 02:30:00": dst_gap_time,
            "2013-03-10": None,
            "2013-03-10 24:00:00": None,
        },
    )
    valid = dict.fromkeys(
        [f"2013-03-10T02:30{offset}" for offset in ("+08:00", "-0330", "Z")],
        dst_gap_time,
    )
    invalid = dict.fromkeys(
        ["2013-03-10T02:30", "2013-03-10T02:30:00+08:00", "2013-02-30T02:30+08:00"]
    )
    check(times.parse_offset_time, "string", {**valid, **invalid})
    check(
        times.format_time,
        "timestamp_ntz",
        {dst_gap_time.replace(microsecond=5): "2013-03-10 02:30:00"},
    )
    hour_starts = {
        dst_gap_time: datetime(2013, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
    }
    check(
        lambda time: times.slot_start(time, timedelta(hours=1)),
        "timestamp_ntz",
        hour_starts,
    )


def test_from_epoch_seconds_uses_given_time_zone(check):
    cases = {
        1672531200: datetime(2023, 1, 1, 8),
        646790400: datetime(1990, 7, 1, 9),
        2**62: None,
        None: None,
    }
    check(
        lambda seconds: times.from_epoch_seconds(seconds, "Asia/Shanghai"),
        "bigint",
        cases,
    )


def test_month_arithmetic_crosses_year_boundaries():
    assert times.add_months(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert times.month_range(date(2023, 12, 9), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert times.month_range(date(2024, 2, 1), date(2024, 1, 1)) == []


def test_unit_conversions_round_half_to_even(check):
    tenths = [value / 10 for value in range(-1000, 1500)]
    check(
        units.to_celsius,
        "double",
        {**{f: round((f - 32) / 1.8) for f in tenths}, None: None, 1e30: None},
    )
    check(
        units.to_kilometres_per_hour,
        "double",
        {mph: round(mph * 1.609344) for mph in tenths},
    )


JSON_FRAGMENTS = [
    *'[]{},:" \n\\0-1.e',
    '"a"',
    '"a":',
    "null",
    "true",
    "\\u00e9",
    "\\x",
    "{}",
    "[]",
    "é",
    "\x01",
]


def _parse_strict_json(body: str) -> object:
    return json.loads(body, parse_constant=int)


def _try_decode(decode, body: str) -> object:
    try:
        return decode(body)
    except ValueError:
        return ValueError


@settings(max_examples=1000, deadline=None)
@given(
    st.integers(0, 60),
    st.integers(0, 3),
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=3),
)
def test_stack_based_decoder_matches_stdlib_json(start, removed_count, inserted):
    valid_json = '[{"a": [1.5e3, -2, "x\\"y"], "b": {"c": null}}, [], false, {}]'
    body = valid_json[:start] + "".join(inserted) + valid_json[start + removed_count :]
    assert _try_decode(trees.decode, body) == _try_decode(_parse_strict_json, body)


def test_only_well_formed_json_objects_are_parsed(check):
    valid_json = '{"a": 1, "list": [{"b": "x]}"}, {"b": null}], "z": {"end": true}}'
    mutated = [valid_json[:end] for end in range(len(valid_json))]
    mutated += [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    mutated += [
        valid_json + suffix
        for suffix in (
            " \n",
            "x",
            "}",
            "]",
            ",",
            valid_json,
            "," + valid_json,
            ',"k":1',
        )
    ]
    edge_cases = [
        f"[{valid_json}]",
        "null",
        "7",
        "{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "text"}',
        '{"a": 1, "a": 2}',
    ]
    edge_cases += [
        valid_json + suffix
        for suffix in (
            '],"x":[1',
            '],"end":true} junk',
            '],"values":[{},{}',
            "]}",
            ',{}]} "',
        )
    ]
    rng = random.Random(4)
    for _ in range(2000):
        start = rng.randrange(len(valid_json) + 1)
        inserted = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(0, 3)))
        mutated.append(
            valid_json[:start] + inserted + valid_json[start + rng.randint(0, 2) :]
        )

    cases = {
        body: isinstance(_try_decode(_parse_strict_json, body), dict)
        for body in [valid_json, *mutated, *edge_cases]
    }
    check(
        lambda body: documents.parse_object(body, "struct<a: int>").isNotNull(),
        "string",
        cases,
    )
    check(
        lambda body: documents.parse_listing(
            body, "list", "struct<b: string>"
        ).isNotNull(),
        "string",
        cases,
    )


def test_invalid_array_element_becomes_null_without_affecting_others(check):
    cases = {
        '{"list": [{"n": 1}, 5, {"n": "x"}, null, [2], {"n": 3}]}': [
            1,
            None,
            None,
            None,
            None,
            3,
        ],
        '{"list": []}': [],
        '{"list": {"n": 1}}': None,
        '{"list": "[]"}': None,
    }
    check(
        lambda body: documents.parse_listing(body, "list", "struct<n: int>")["list"][
            "n"
        ],
        "string",
        cases,
    )
