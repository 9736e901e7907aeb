"""Tests for decoding statistical cubes."""

import itertools
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string

from marketloom.operators.cubes import (
    CUBE_SCHEMA,
    code_lists,
    flatten_cubes,
    monthly_table,
    unpivot_period_index,
    slice_series,
)
from marketloom.operators.documents import parse_documents
from marketloom.session import session_settings
from marketloom.sources.archive import SCHEMAS
from marketloom.sources.landing import DOCUMENT_FILE_SCHEMA
from tests.builders import cube, day
from tests.compare import assert_rows, get_physical_plan

_SPARSE_CUBE = cube(
    {"geo": ["FR", "DE"], "time": ["2024-01", "2024-02", "2024-03"]},
    {"0": 3.4, "2": 2.4, "4": 2.7},
)
_APRIL_CUBE = cube(
    {"time": ["2024-04"], "unit": ["PCT"], "geo": {"FR": 1, "DE": 0}}, {"1": 2.0}
)


def _parse_cubes(rows, *bodies):
    return parse_documents(
        rows(
            DOCUMENT_FILE_SCHEMA,
            *((n, "d", "2024-05-01", b) for n, b in enumerate(bodies)),
        ),
        CUBE_SCHEMA,
    )


def test_each_cube_is_decoded_with_its_own_dimension_metadata(rows):
    cells = monthly_table(
        _parse_cubes(rows, _SPARSE_CUBE, _APRIL_CUBE), ["geo", "unit"], {"place": "geo"}
    )
    assert_rows(
        cells.select("geo", "place", "unit", "date", "value"),
        [
            ("FR", "FR!", None, day("2024-01-01"), 3.4),
            ("FR", "FR!", None, day("2024-03-01"), 2.4),
            ("DE", "DE!", None, day("2024-02-01"), 2.7),
            ("FR", "FR!", "PCT", day("2024-04-01"), 2.0),
        ],
    )


@st.composite
def _cubes(draw):
    """Generate a cube body with arbitrarily ordered index entries, along with its expected cells."""
    names = draw(
        st.lists(st.sampled_from("abcdefghij"), min_size=1, max_size=4, unique=True)
    )
    codes = {
        name: draw(
            st.lists(st.text("xyé=", max_size=2), min_size=1, max_size=3, unique=True)
        )
        for name in names
    }
    grid = list(itertools.product(*codes.values()))
    values = draw(
        st.dictionaries(
            st.integers(0, len(grid) - 1), st.integers(-9, 9), min_size=1, max_size=12
        )
    )
    index = {
        name: {c: codes[name].index(c) for c in draw(st.permutations(codes[name]))}
        for name in names
    }
    cells = [
        (pos, [f"{n}={c}" for n, c in sorted(zip(names, grid[pos]))], value)
        for pos, value in values.items()
    ]
    return cube(index, values), cells


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(_cubes(), min_size=4, max_size=8))
def test_encode_decode_round_trip(rows, cubes):
    decoded = flatten_cubes(_parse_cubes(rows, *(body for body, _ in cubes))).drop(
        "dataset"
    )
    assert_rows(
        decoded,
        [(doc_id, *cell) for doc_id, (_, cells) in enumerate(cubes) for cell in cells],
    )


def test_decodes_cube_whose_cell_count_overflows_bigint(rows):
    huge_cube = cube(
        {"a": ["x"], "b": ["y"], "c": ["z", "w"]}, {"1": 5}, size=[2**40, 2**40, 2**40]
    )
    assert_rows(
        flatten_cubes(_parse_cubes(rows, huge_cube)).select("coordinates"),
        [(["a=x", "b=y", "c=w"],)],
    )


def test_cell_requires_exactly_one_code_even_for_unselected_dimensions(rows):
    body = cube(
        {"unit": {"A": 0, "B": 0, "C": 2}, "time": ["2024-01"]},
        {"0": 1, "1": 2, "2": 3},
    )
    assert_rows(monthly_table(_parse_cubes(rows, body), [], {}).select("value"), [(3,)])


def test_long_code_list_with_gap_decodes_about_as_fast_as_square_cube(rows):
    def build_cells(geo_count, unit_count):
        index = {f"g{n}": n for n in range(1, geo_count)}
        dimensions = {
            "geo": index,
            "unit": [f"u{n}" for n in range(unit_count)],
            "time": ["2024-01"],
        }
        body = cube(
            dimensions,
            {n: n // unit_count for n in range(40_000)},
            size=[geo_count, unit_count, 1],
        )
        return monthly_table(_parse_cubes(rows, body), ["geo"], {"place": "geo"})

    def measure_runtime(cells):
        start_time = time.perf_counter()
        assert (
            cells.where(col("place") == format_string("g%.0f!", "value")).count()
            >= 39_800
        )
        return time.perf_counter() - start_time

    square_df = build_cells(200, 200)
    long_df = build_cells(20_000, 2)
    assert re.search(r"\* Generate", get_physical_plan(long_df))
    assert min(measure_runtime(long_df) for _ in range(2)) < 5 * min(
        measure_runtime(square_df) for _ in range(2)
    )


def test_series_select_cells_matching_all_dimension_filters(rows):
    catalog = rows(
        "symbol string, feed string, dataset string, dim_filter array<struct<dimension: string, code: string>>",
        ("FR_PCT", "cube", "d", [("unit", "PCT"), ("geo", "FR")]),
        ("DE", "cube", "d", [("geo", "DE")]),
        ("NO_UNIT", "cube", "d", [("unit", None)]),
        ("OTHER_FEED", "list", "d", None),
        ("OTHER_DATASET", "cube", "e", None),
    )
    series = slice_series(_parse_cubes(rows, _SPARSE_CUBE, _APRIL_CUBE), catalog)
    assert_rows(series.select("symbol", "value"), [("FR_PCT", 2.0), ("DE", 2.7)])


def test_code_keeps_latest_non_null_label(rows):
    def build_cube(label):
        return cube(
            {},
            {},
            dimension={
                "geo": {
                    "category": {"index": {"FR": 0}, "label": label and {"FR": label}}
                }
            },
        )

    codes = code_lists(
        _parse_cubes(rows, build_cube("Gaul"), build_cube("France"), build_cube(None))
    )
    assert_rows(
        codes.select("code", "label", "label_count", "doc_count"),
        [("FR", "France", 2, 3)],
    )


@pytest.mark.parametrize("keep_nulls", [False, True])
def test_inferred_period_struct_unpivots_to_per_document_positions(rows, keep_nulls):
    schema = "doc_id bigint, dataset string, index struct<`2024-01`: bigint, `2024-Q1`: bigint>"
    documents = rows(schema, (1, "d", (3, 3)), (2, "d", (None, 0)), (3, "d", None))
    non_null_rows = [
        (1, "2024-01", 3, True, day("2024-01-01")),
        (1, "2024-Q1", 3, True, None),
        (2, "2024-Q1", 0, False, None),
    ]
    null_rows = [(2, "2024-01", None, False, day("2024-01-01"))] if keep_nulls else []
    assert_rows(
        unpivot_period_index(documents, "index", keep_nulls=keep_nulls).drop("dataset"),
        non_null_rows + null_rows,
    )


def test_series_join_does_not_sort_cells(spark, rows):
    catalog = rows(SCHEMAS["series_catalog"], ("ALL", "cube", "d"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        series = slice_series(_parse_cubes(rows, _SPARSE_CUBE), catalog)
        sort_inputs = re.findall(
            r"^\(\d+\) Sort\b.*\n(.*)", get_physical_plan(series), re.MULTILINE
        )
        assert not any("position#" in columns for columns in sort_inputs)
        assert_rows(
            series.select("symbol", "value"), [("ALL", 3.4), ("ALL", 2.4), ("ALL", 2.7)]
        )
