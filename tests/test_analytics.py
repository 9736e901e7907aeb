"""Tests for report edge cases and the error bounds of approximate reports."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, length

from marketloom.analytics import sketches
from marketloom.analytics.revisions import (
    daily_versions,
    latest_known_values,
    point_in_time_panel,
    revision_history,
)
from marketloom.operators.trades import clean_trades
from marketloom.queries import intraday
from tests.builders import (
    RECEIVED_TRADES_SCHEMA,
    PRICES_SCHEMA,
    SERIES_LOADS_SCHEMA,
    day,
    instant,
    month,
)
from tests.compare import assert_rows


def test_reverting_to_earlier_value_creates_new_version(rows):
    values = [1.0, 1.0, None, None, 1.0, 3.0]
    loads = rows(
        SERIES_LOADS_SCHEMA,
        *(
            ("A", month(1), v, f"2025-01-0{n}", n)
            for n, v in enumerate(values, start=1)
        ),
    )
    days = {n: instant(f"2025-01-0{n}") for n in range(1, 7)}
    assert_rows(
        revision_history(loads).drop("symbol", "date"),
        [
            (1, 1.0, days[1], days[3], None),
            (2, None, days[3], days[5], None),
            (3, 1.0, days[5], days[6], None),
            (4, 3.0, days[6], None, 2.0),
        ],
    )


def test_withdrawn_observation_falls_back_to_previous_period(rows):
    observations = [
        (month(1), 1.0, "2025-01-02 23:59"),
        (month(2), 2.0, "2025-01-03"),
        (month(1), 1.5, "2025-01-04"),
        (month(2), None, "2025-01-05"),
        (month(2), 2.5, "2025-01-06"),
        (day("2025-01-08"), 3.0, "2025-01-02"),
    ]
    loads = rows(
        SERIES_LOADS_SCHEMA,
        *(("RATE", *observation, n) for n, observation in enumerate(observations)),
    )
    bars = rows(PRICES_SCHEMA, *(("A", f"2025-01-0{n}", n) for n in range(1, 10)))
    expected_rates = [None, 1.0, 2.0, 2.0, 1.5, 2.5, 2.5, 3.0, 3.0]
    panel = point_in_time_panel(bars, loads, ["RATE", "ABSENT"]).select(
        "adj_close", "RATE", "ABSENT"
    )
    assert_rows(
        panel, [(n, value, None) for n, value in enumerate(expected_rates, start=1)]
    )
    assert point_in_time_panel(bars, loads, ["ABSENT"]).count() == 9


def test_far_future_observation_adds_only_one_lookup_row(rows):
    loads = rows(
        SERIES_LOADS_SCHEMA,
        ("RATE", month(1), 1.0, "2025-01-02", 1),
        ("RATE", "9999-12-01", 9.0, "2025-01-02", 1),
    )
    assert latest_known_values(daily_versions(loads)).count() == 2
    assert_rows(
        point_in_time_panel(
            rows(PRICES_SCHEMA, ("A", "2025-06-01", 1)), loads, ["RATE"]
        ).select("RATE"),
        [(1.0,)],
    )


@pytest.fixture(scope="module")
def busy_trades(rows):
    """Generate enough trades and symbols to force every sketch to approximate; one symbol has a third of the trades."""
    rng = np.random.default_rng(0)
    start = instant("2026-01-04 22:00")
    count = 45_000
    times = [
        start + dt.timedelta(seconds=seconds)
        for seconds in rng.uniform(0, 4 * 3600, count)
    ]
    delays = rng.lognormal(0, 2.5, count) - 0.1
    volumes = rng.lognormal(3, 2, count)
    trades = [
        (
            n,
            f"S{n % 9000}" if n % 3 else "HOT",
            time,
            1.0,
            volume,
            time + dt.timedelta(seconds=delay),
        )
        for n, (time, delay, volume) in enumerate(zip(times, delays, volumes))
    ]
    edge_cases = [
        (-1, "", start, 1.0, 1.0, start),
        (-2, None, start, 1.0, 1.0, start),
        (-3, "X", None, 1.0, -1.0, start),
    ]
    return rows(
        RECEIVED_TRADES_SCHEMA, *trades, *trades[:500], *edge_cases
    ).repartition(4)


def _check_delays(report, trades):
    trades_pdf = trades.dropna(subset="trade_timestamp").toArrow().to_pandas()
    trades_pdf["delay"] = (
        (trades_pdf.received_at - trades_pdf.trade_timestamp)
        / dt.timedelta(microseconds=1)
        / 1e6
    )
    groups = {None: trades_pdf.delay} | dict(
        list(trades_pdf.delay.groupby(trades_pdf.received_at.dt.floor("h")))
    )
    report_rows = report.toArrow().to_pylist()
    assert len(report_rows) == len(groups)
    for row in report_rows:
        delays = groups[row["arrival_hour"]]
        assert (row["trade_count"], row["over_two_minutes"]) == (
            len(delays),
            (delays > 120).sum(),
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = (delays < row[name]).sum() + 1
            max_rank = (delays <= row[name]).sum()
            tolerance = len(delays) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def _check_sizes(report, trades):
    groups = dict(
        clean_trades(trades).groupBy("symbol").agg(collect_list("volume")).collect()
    )
    report_rows = report.collect()
    assert len(report_rows) == len(groups)
    for row in report_rows:
        volumes = np.array(groups[row.symbol])
        assert (row.trade_count, row.max_volume) == (len(volumes), volumes.max())
        assert volumes.min() <= row.p50 <= row.p90 <= row.p99 <= row.max_volume
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert (volumes < row[name]).sum() <= (quantile + 0.02) * len(volumes) + 1
            assert (volumes <= row[name]).sum() >= (quantile - 0.02) * len(volumes) - 1


def _check_symbols(report, trades):
    trades_pdf = (
        trades.dropna(subset=["symbol", "trade_timestamp"]).toArrow().to_pandas()
    )
    groups = {("all", None): trades_pdf.symbol}
    for grain, unit in {"hour": "h", "day": "D"}.items():
        groups |= {
            (grain, start): group
            for start, group in trades_pdf.symbol.groupby(
                trades_pdf.trade_timestamp.dt.floor(unit)
            )
        }
    report_rows = report.toArrow().to_pylist()
    assert len(report_rows) == len(groups)
    for row in report_rows:
        symbols = groups[row["grain"], row["period_start"]]
        assert row["row_count"] == len(symbols)
        assert row["symbol_count"] == pytest.approx(symbols.nunique(), rel=0.05, abs=0)


def test_delay_quantiles_are_within_rank_error_bound(busy_trades, archive):
    _check_delays(sketches.arrival_delays(busy_trades), busy_trades)
    _check_delays(
        intraday.approx_arrival_delay(archive.spark, archive.folder),
        archive.read("trades"),
    )


def test_size_quantiles_from_merged_sketches_are_within_rank_error_bound(
    busy_trades, archive
):
    daily_sketches = sketches.daily_size_sketches(busy_trades)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 12_000
    _check_sizes(sketches.size_quantiles(daily_sketches), busy_trades)
    _check_sizes(
        intraday.approx_trade_size_quantiles(archive.spark, archive.folder),
        archive.read("trades"),
    )


def test_symbol_counts_from_merged_sketches_are_within_five_percent(
    busy_trades, archive
):
    hourly_sketches = sketches.hourly_symbol_sketches(busy_trades)
    assert hourly_sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    _check_symbols(sketches.active_symbols(hourly_sketches), busy_trades)
    _check_symbols(
        intraday.approx_active_symbols(archive.spark, archive.folder),
        archive.read("trades"),
    )
