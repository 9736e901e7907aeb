"""Tests for column expressions."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketloom.functions.dates import (
    floor_time,
    from_epoch_millis,
    minute_parts,
    parse_day,
    parse_month,
    utc_date,
)
from marketloom.functions.nested import lookup, parse_json_object, struct_to_map
from marketloom.functions.numbers import parse_decimal, pearson, percent_change
from tests.builders import day, instant
from tests.compare import assert_rows, get_physical_plan


@pytest.mark.parametrize(
    "parse, valid, invalid",
    [
        (
            parse_day,
            {"2024-02-29": day("2024-02-29")},
            [
                "2023-02-29",
                "2024-2-9",
                " 2024-02-29",
                "2024-02-29\n",
                "2024-02-29T00",
                "2024-02",
                "",
                None,
            ],
        ),
        (
            parse_month,
            {"2024-12": day("2024-12-01")},
            ["2024-13", "2024-00", "2024-1", "2024-Q1", "2024-12-01", None],
        ),
        (
            parse_decimal,
            {"4.25": 4.25, " -3 ": -3.0, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01},
            [
                ".",
                "n/a",
                "1,204.5",
                "",
                "NaN",
                "-Infinity",
                "1e999",
                "1f",
                "0x1p3",
                "\t1",
                None,
            ],
        ),
    ],
)
def test_text_is_parsed_strictly(rows, parse, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    texts = rows("text string", *((text,) for text in expected))
    assert_rows(texts.select("text", parse(col("text"))), expected.items())


def test_timestamp_functions_use_utc_and_handle_pre_epoch_values(rows):
    timestamps = rows(
        "at timestamp",
        ("2026-01-01 00:07:59.999999",),
        ("1969-12-31 23:59:59.5",),
        (None,),
    )
    assert_rows(
        timestamps.select(
            utc_date("at"), floor_time("at", 300), *minute_parts("at").values()
        ),
        [
            (day("2026-01-01"), instant("2026-01-01 00:05"), 2026, 1, 1, 0, 7),
            (day("1969-12-31"), instant("1969-12-31 23:55"), 1969, 12, 31, 23, 59),
            (None,) * 7,
        ],
    )


def test_out_of_range_epoch_millis_return_null(rows):
    millis = rows("t bigint", (1500,), (2**62,), (-(2**63),))
    expected = [(instant("1970-01-01 00:00:01.5"),), (None,), (None,)]
    assert_rows(millis.select(from_epoch_millis(col("t"))), expected)


def test_percent_change_is_null_for_zero_base_or_null_input(rows):
    cases = [
        (110, 100, 10.0),
        (1, -2, -150.0),
        (1, 0, None),
        (1, None, None),
        (None, 1, None),
    ]
    pairs = rows("a double, b double", *cases)
    assert_rows(pairs.select("a", "b", percent_change("a", "b")), cases)


def test_correlation_with_constant_column_is_null(rows):
    points = rows("x double, y double, flat double", (1, 2, 5), (2, 4, 5), (3, 6, 5))
    assert_rows(points.agg(pearson("x", "y"), pearson("x", "flat")), [(1.0, None)])


def test_only_single_complete_json_object_is_valid(rows):
    # Deliberately corrupt inputs: truncated JSON, trailing content, non-objects and non-standard syntax.
    corrupt = [
        None,
        "",
        " ",
        "null",
        "1",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    corrupt += [
        '{"a":1}' + suffix
        for suffix in (" x", "}", "]", "]}", ',{"a":2}', '],"b":[1', ',"b":2')
    ]
    valid = [
        ('\n{"a": 1, "b": [2]} ', False, False, (1,)),
        ("{}", False, False, (None,)),
    ]
    expected = [
        *valid,
        ('{"a":"one"}', False, True, (None,)),
        *((text, True, False, None) for text in corrupt),
    ]
    texts = rows("text string", *expected)
    assert_rows(
        texts.select("text", parse_json_object(col("text"), "a bigint")), expected
    )


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab]}",\\é', max_size=4),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("abc"), inner, max_size=2),
    max_leaves=5,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.sampled_from("abc"), _JSON_VALUES, min_size=2))
def test_corrupt_flag_matches_strict_parser_for_every_json_fragment(rows, document):
    def is_corrupt(text):
        try:
            return not isinstance(json.loads(text), dict)
        except ValueError:
            return True

    serialized = json.dumps(document)
    starts = [
        offset for offset, character in enumerate(serialized) if character in "{["
    ]
    fragments = {
        serialized[start:end]
        for start in starts
        for end in range(start, len(serialized) + 1)
    }
    expected = [(text, is_corrupt(text)) for text in fragments]
    parsed = rows("text string", *expected).select(
        "text", parse_json_object(col("text"), "a string")
    )
    assert_rows(parsed.select("text", "is_corrupt"), expected)


def test_json_is_parsed_once_across_filter_and_projection(archive):
    parsed = archive.read("socket_frames").select(
        parse_json_object(col("frame"), "type string, msg string")
    )
    error_frames = parsed.where(col("payload.type") == "error").select(
        "payload.*", "is_corrupt"
    )
    assert get_physical_plan(error_frames).count("from_json") == 1


@pytest.mark.parametrize(
    "keep_nulls, entries",
    [(False, [("2024.01", 1)]), (True, [("2024.01", 1), ("a b", None)])],
)
def test_struct_fields_become_map_keys(rows, keep_nulls, entries):
    df = rows("index struct<`2024.01`: bigint, `a b`: bigint>", ((1, None),), (None,))
    map_col = struct_to_map(col("index"), "bigint", keep_nulls=keep_nulls)
    assert_rows(df.select(map_col), [(entries,), (None,)])


def test_lookup_returns_null_for_missing_keys(rows):
    keys = rows("key string", ("a",), ("A",), (None,))
    assert_rows(
        keys.select(lookup({"a": 1}, "key"), lookup({}, "key")),
        [(1, None), (None, None), (None, None)],
    )
