"""Tests for long-format series, returns and the fact tables derived from them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketloom.operators.bars import clean_headers, resample_bars, standardize_bars
from marketloom.operators.facts import indicator_series, merge_feeds, monthly_panel
from marketloom.operators.returns import trailing_returns
from marketloom.operators.series import bucket_means, compare_yoy_bases, tagged_union
from marketloom.operators.trailing import trailing_max, trailing_min, trailing_sum
from tests.builders import PRICES_SCHEMA, SERIES_SCHEMA, day, month
from tests.compare import assert_rows

_SERIES_WITH_METADATA_SCHEMA = f"{SERIES_SCHEMA}, frequency string, geo string"


def test_union_matches_columns_by_name_and_keeps_duplicates(rows):
    left = rows("a int, b int", (1, 2), (1, 2))
    right = rows("extra int, b int, a int", (0, 4, 3))
    assert_rows(
        tagged_union([left, right], ["x", "y"], ["a", "b"]),
        [("x", 1, 2), ("x", 1, 2), ("y", 3, 4)],
    )
    with pytest.raises(ValueError, match="at least one input"):
        tagged_union([], [], ["a"])
    with pytest.raises(ValueError, match="1 tags for 2 inputs"):
        tagged_union([left, right], ["x"], ["a"])


def test_missing_month_shifts_row_based_yoy_base_but_not_calendar_base(rows):
    series = rows(
        SERIES_SCHEMA, *(("A", month(n), 100 + n) for n in range(1, 16) if n != 2)
    )
    assert_rows(
        compare_yoy_bases(series)
        .where(col("date") >= month(13))
        .drop("symbol", "value"),
        [
            (month(13), 11.881188, None, False),
            (month(14), None, 12.871287, True),
            (month(15), 11.650485, 11.650485, False),
        ],
        tolerance=1e-7,
    )


def test_indicator_fact_applies_catalog_rules(rows):
    observations = [
        (symbol, month(n), n - 1)
        for symbol in ("INDEX", "RATE", "UNLISTED")
        for n in range(1, 15)
    ]
    catalog = rows("symbol string, fact_rule string", ("INDEX", "yoy"), ("RATE", None))
    fact = indicator_series(
        rows(_SERIES_WITH_METADATA_SCHEMA, *observations), catalog
    ).where(col("date") >= month(13))
    expected = [
        ("INDEX", 1, None),
        ("INDEX", 2, 1200.0),
        ("RATE", 1, 12.0),
        ("RATE", 2, 13.0),
    ]
    assert_rows(fact.select("symbol", "month", "value"), expected)
    with pytest.raises(ValueError, match="catalogue or fixed rules"):
        indicator_series(rows(_SERIES_WITH_METADATA_SCHEMA))


def test_merge_feeds_prefers_last_feed_for_duplicate_dates(rows):
    list_feed = rows(
        _SERIES_WITH_METADATA_SCHEMA, ("A", month(1), 1.0), ("A", month(2), 2.0)
    )
    cube_feed = rows(_SERIES_WITH_METADATA_SCHEMA, ("A", month(2), 20.0))
    assert_rows(
        merge_feeds(list_feed, cube_feed).select("date", "value"),
        [(month(1), 1.0), (month(2), 20.0)],
    )


def test_panel_computes_returns_across_gaps_without_forward_filling_indicators(rows):
    closes = {"2024-01-30": 90, "2024-01-31": 100, "2024-02-28": 110, "2024-04-15": 99}
    vix = {"2024-01-02": 10, "2024-01-03": None, "2024-01-04": 20, "2024-03-01": 30}
    prices = rows(PRICES_SCHEMA, *(("A", *close) for close in closes.items()))
    indicators = rows(
        SERIES_SCHEMA,
        ("FED_FUNDS", "2024-02-01", 5),
        *(("VIX", *observation) for observation in vix.items()),
    )
    assert_rows(
        monthly_panel(prices, indicators).select(
            "date", "adj_close", "market_return", "VIX", "FED_FUNDS", "CPI_US"
        ),
        [
            (day("2024-01-01"), 100, None, 15, None, None),
            (day("2024-02-01"), 110, 10, None, 5, None),
            (day("2024-04-01"), 99, -10, None, None, None),
        ],
    )


def test_panel_supports_custom_indicator_columns(rows):
    prices = rows(PRICES_SCHEMA, ("A", month(13), 1))
    indicators = rows(SERIES_SCHEMA, *(("JOBS.EU", month(n), n) for n in range(1, 14)))
    panel = monthly_panel(prices, indicators, {"JOBS.EU": "yoy"})
    assert panel.columns[4] == "JOBS.EU_YOY"
    assert_rows(panel, [(month(13), "A", 1, None, 1200, 2024, 1)])
    with pytest.raises(ValueError, match="mean, last and yoy"):
        monthly_panel(prices, indicators, {"JOBS.EU": "median"})


def test_trailing_returns_are_null_when_base_month_is_missing(rows):
    prices = rows(
        PRICES_SCHEMA,
        ("A", "2023-12-29", 100),
        ("A", "2024-02-15", 110),
        ("A", "2024-03-28", 121),
    )
    assert_rows(
        trailing_returns(prices).select("date", "return_1m", "return_3m", "return_ytd"),
        [
            (month(12), None, None, None),
            (month(14), None, None, 10),
            (month(15), 10, 21, 21),
        ],
    )


@pytest.mark.parametrize("size", [3, 10, 27])
def test_chunked_windows_match_pandas_rolling_with_outlier(rows, size):
    values = np.random.default_rng(size).normal(size=70)
    values[5] = 1e15
    series = rows(
        SERIES_SCHEMA,
        *(("A", month(n), value) for n, value in enumerate(values, start=1)),
    )
    window_columns = [
        window_fn(col("value"), size)
        for window_fn in (trailing_sum, trailing_max, trailing_min)
    ]
    expected = [
        (window.sum(), window.max(), window.min())
        for window in pd.Series(values).rolling(size)
    ]
    assert_rows(
        series.select("date", *window_columns),
        [(month(n), *row) for n, row in enumerate(expected, start=1)],
    )


def test_price_headers_are_cleaned_and_case_insensitive(rows):
    schema = "symbol string, Date date, `('Adj Close', 'A.B')` double, CLOSE double, High double, low double, "
    schema += "Open double, Volume bigint, load_id bigint, ingested_at timestamp"
    raw_bars = rows(schema, ("A", "2024-02-29", 1, 2, 3, 4, 5, 6))
    assert clean_headers(raw_bars).columns[1:4] == ["Date", "Adj_Close", "CLOSE"]
    bars = standardize_bars(raw_bars)
    assert bars.columns == [name.lower() for name in bars.columns]
    assert_rows(
        bars, [("A", day("2024-02-29"), 1, 2, 3, 4, 5, 6, None, None, 2024, 2, 29)]
    )


def test_rejects_invalid_schemas_and_periods(rows):
    with pytest.raises(ValueError, match="not distinct"):
        clean_headers(rows("`('Close', 'A')` double, `('Close', 'B')` double"))
    with pytest.raises(ValueError, match="unknown price columns: close"):
        standardize_bars(rows(PRICES_SCHEMA))
    with pytest.raises(ValueError, match="fortnight"):
        resample_bars(rows(PRICES_SCHEMA), ["fortnight"])
    with pytest.raises(ValueError, match="fortnight"):
        bucket_means(rows(PRICES_SCHEMA), "date", "adj_close", ["fortnight"])
