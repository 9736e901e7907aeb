"""Tests for filter specs, date range and month filters, and latest-version selection."""

import pytest

from marketloom.operators.selection import (
    Between,
    filter_by_spec,
    select_months,
    select_range,
)
from marketloom.operators.versions import deduplicate_loads, latest_by_date
from tests.builders import SERIES_LOADS_SCHEMA, day
from tests.compare import assert_rows

_DATES = ["2025-11-01", "2025-11-30", "2025-12-01", "2026-01-31", "2026-02-01"]


@pytest.fixture
def labelled(rows):
    return rows(
        "n int, a string, `b.c` string",
        (1, None, "x"),
        (2, "v", "y"),
        (3, None, "y"),
        (4, "O'R", None),
    )


@pytest.fixture
def dated(rows):
    return rows("date date, year int", *((date, int(date[:4])) for date in _DATES))


@pytest.mark.parametrize(
    "spec, kept",
    [
        (None, [1, 2, 3, 4]),
        ({"a": None, "b.c": ["x", "y"]}, [1, 3]),
        ({"b.c": {"y"}, "n": (1, 2)}, [2]),
        ({"a": "O'R"}, [4]),
        ({"a": "V"}, []),
        ({"n": []}, []),
        ({"n": Between(2, 3)}, [2, 3]),
        ({"n": Between(end=1)}, [1]),
    ],
)
def test_filter_by_spec_requires_all_conditions_to_match(labelled, spec, kept):
    assert_rows(filter_by_spec(labelled, spec).select("n"), [(n,) for n in kept])


def test_filter_by_spec_reports_unknown_columns(labelled):
    with pytest.raises(ValueError, match="unknown filter columns: c, d"):
        filter_by_spec(labelled, {"n": 1, "d": 1, "c": None})


@pytest.mark.parametrize(
    "bounds, kept",
    [
        ({}, _DATES),
        ({"start": "2025-11-30", "end": "2026-01-31"}, _DATES[1:4]),
        (
            {"start": "2025-11-30", "end": "2026-01-31", "include_start": False},
            _DATES[2:4],
        ),
        ({"start": day("2026-01-01")}, _DATES[3:]),
        ({"start": "", "end": "2025-11-01"}, _DATES[:1]),
    ],
)
def test_select_range_filters_by_date_bounds(dated, bounds, kept):
    assert_rows(
        select_range(dated, **bounds).select("date"), [(day(date),) for date in kept]
    )


@pytest.mark.parametrize(
    "choice, kept",
    [
        ({}, _DATES),
        ({"periods": "2025-11"}, _DATES[:2]),
        ({"periods": ["2026-01", "2025-11", "2026-01"]}, [*_DATES[:2], _DATES[3]]),
        ({"start": "2025-12", "end": "2026-01"}, _DATES[2:4]),
    ],
)
def test_select_months_filters_by_list_or_range(dated, choice, kept):
    assert_rows(
        select_months(dated, **choice).select("date"), [(day(date),) for date in kept]
    )


@pytest.mark.parametrize(
    "choice, message",
    [
        ({"periods": ["2025-11"], "end": "2025-12"}, "not both"),
        ({"start": "2025-11"}, "both a start and an end"),
        ({"start": "2026-01", "end": "2025-12"}, "starts after"),
        ({"start": "2025-11-01", "end": "2025-12"}, "YYYY-MM"),
        ({"periods": ["2025-13"]}, "YYYY-MM"),
        ({"periods": ["2025-11", None]}, "YYYY-MM"),
    ],
)
def test_select_months_rejects_invalid_arguments(dated, choice, message):
    with pytest.raises(ValueError, match=message):
        select_months(dated, **choice)


def test_deduplication_keeps_latest_full_row_and_latest_by_date_prioritizes_date(rows):
    loads = rows(
        SERIES_LOADS_SCHEMA,
        ("A", "2025-01-01", 1.0, "2025-03-01", 9),
        ("A", "2025-01-01", 2.0, "2025-04-01", 1),
        ("A", "2025-01-01", None, "2025-04-01", 2),
        ("A", "2025-01-01", None, "2025-04-01", 2),
        ("A", "2025-02-01", 3.0, "2025-03-01", 9),
    )
    assert_rows(
        deduplicate_loads(loads).select("value", "load_id"), [(None, 2), (3.0, 9)]
    )
    assert_rows(latest_by_date(loads, ["symbol"]).select("value"), [(3.0,)])
