"""Tests for URL filtering as of fetch time, using synthetic blocklists, allowlists and captures."""

import re

import pytest
from pyspark.sql.functions import lit

from marketloom.llm.url_filters import filter_captures, validity_intervals
from tests.builders import instant
from tests.compare import assert_rows, get_physical_plan

_EVENTS_SCHEMA = "list_name string, action string, pattern string, listed boolean, effective_at timestamp"
_CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
_JAN, _FEB, _MAR, _APR = (f"2025-0{month}-01" for month in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def intervals(rows):
    events = [
        ("abuse", "block", "bad.example", False, "2024-06-01"),
        ("abuse", "block", "bad.example", True, _JAN),
        ("abuse", "block", "bad.example", True, _JAN),
        ("abuse", "block", "https://BAD.example./", True, "2025-01-15"),
        ("abuse", "block", "bad.example", False, _FEB),
        ("abuse", "block", "bad.example", True, _MAR),
        ("appeals", "allow", "ok.bad.example", True, _JAN),
        ("appeals", "allow", "10.0.0.1", True, _JAN),
        (None, "block", "10.0.0.1", True, _JAN),
        ("abuse", "block", "bad.example/ads/", True, _JAN),
        ("abuse", "block", "torn.example", True, _JAN),
        ("abuse", "block", "torn.example", False, _JAN),
        ("abuse", "block", None, True, _JAN),
        ("abuse", "block", "undated.example", True, None),
        ("abuse", "block", "unsure.example", None, _JAN),
        ("abuse", None, "aimless.example", True, _JAN),
    ]
    return validity_intervals(
        rows(_EVENTS_SCHEMA, *events).withColumn("valid_to", lit("mine"))
    )


def test_events_produce_non_overlapping_intervals(intervals):
    active_entries = [
        ("appeals", "ok.bad.example"),
        ("appeals", "10.0.0.1"),
        (None, "10.0.0.1"),
    ]
    expected = [
        (*entry, instant(_JAN), None)
        for entry in [*active_entries, ("abuse", "bad.example/ads")]
    ]
    expected += [
        ("abuse", "bad.example", instant(_JAN), instant(_FEB)),
        ("abuse", "bad.example", instant(_MAR), None),
    ]
    assert_rows(intervals.drop("action"), expected)


def test_most_specific_rule_at_fetch_time_takes_precedence(rows, intervals):
    cases = [
        ("http://bad.example/", "2024-12-31 23:59:59.999999", "unlisted"),
        ("http://bad.example/", _JAN, "block"),
        ("http://bad.example/", _JAN, "block"),
        ("http://bad.example/", _FEB, "unlisted"),
        ("HTTPS://me:pw@a.b.Bad.Example.:8080?x=/y", _APR, "block"),
        ("http://bad.example@other.example/bad.example", _APR, "unlisted"),
        ("http://notbad.example/", _APR, "unlisted"),
        ("www.ok.bad.example/page", _APR, "allow"),
        ("http://ok.bad.example//ads/" + "deep/" * 20_000, _APR, "block"),
        ("http://ok.bad.example/adsense", _APR, "allow"),
        *(
            (f"http://ok.bad.example/{path}", _APR, "block")
            for path in ("%61ds", "./ads/%zz", "../x/%2e%2E/ads/a+b")
        ),
        *(
            (f"http://ok.bad.example/{path}", _APR, "allow")
            for path in ("ads/..", "ads%2Fx", "ads%", "%E9/ads")
        ),
        ("http://10.0.0.1/", _APR, "block"),
        ("http://[::1]/", _APR, "unlisted"),
        ("http://fine.example/", None, "undated"),
        *((url, _APR, "invalid_url") for url in (None, "", "http:///path")),
    ]
    captures = rows(
        _CAPTURES_SCHEMA, *((None, url, fetched_at) for url, fetched_at, _ in cases)
    )
    result = filter_captures(
        captures.withColumns(dict.fromkeys(["pattern", "kept"], lit(1))), intervals
    )
    expected = [
        (
            url,
            fetched_at and instant(fetched_at),
            reason in ("allow", "unlisted"),
            reason,
        )
        for url, fetched_at, reason in cases
    ]
    assert_rows(result.select("url", "fetched_at", "kept", "reason"), expected)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(rows, intervals):
    capture = rows(_CAPTURES_SCHEMA, (1, "http://bad.example/", _JAN))
    assert_rows(
        filter_captures(capture, validity_intervals(rows(_EVENTS_SCHEMA))).select(
            "kept"
        ),
        [(True,)],
    )
    assert filter_captures(rows(_CAPTURES_SCHEMA), intervals).isEmpty()
