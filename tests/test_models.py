"""Trends, regressions, forecasts and regimes: against NumPy where exact, on held-out data where not."""

import datetime as dt
import logging
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnull,
    lit,
    spark_partition_id,
    substring,
    when,
)

from marketloom import sizing
from marketloom.models import regimes
from marketloom.models.forecasts import (
    forecast_errors,
    forecast_indicators,
    forecast_volatility,
)
from marketloom.models.nowcast import monthly_vintages, nowcast, nowcast_with_gauges
from marketloom.models.regimes import hidden_regimes
from marketloom.models.returns import direction_scores
from marketloom.models.smoothing import hodrick_prescott
from marketloom.queries import models
from marketloom.queries.shared_sql import MONTHLY_INDICATORS
from marketloom.session import cut_lineage
from tests.builders import (
    PRICES_SCHEMA,
    SERIES_SCHEMA,
    SERIES_LOADS_SCHEMA,
    day,
    instant,
    month,
    price_path,
)
from tests.compare import assert_rows, get_physical_plan, run_sql


def _query_pandas(archive, statement):
    return run_sql(archive.folder, statement).to_pandas().dropna()


def test_trends_solve_the_smoothing_problem(archive):
    expected = []
    values = _query_pandas(
        archive, f"SELECT symbol, date, value FROM {MONTHLY_INDICATORS} ORDER BY date"
    )
    for _, series in values.groupby("symbol"):
        if len(series) >= 24:
            bends = np.diff(np.eye(len(series)), 2, axis=0)
            trend = np.linalg.solve(
                np.eye(len(series)) + 129600 * bends.T @ bends, series.value
            )
            expected.extend(series.assign(trend=trend).itertuples(index=False))
    assert expected
    assert_rows(
        models.indicator_trend(archive.spark, archive.folder), expected, tolerance=1e-8
    )


@pytest.mark.parametrize("length", [3, 4, 500])
def test_a_straight_line_is_its_own_trend(rows, length):
    line = [("A", month(n), 1e9 + 3.0 * n) for n in range(1, length + 1)]
    trend = hodrick_prescott(
        rows(SERIES_SCHEMA, *line, ("A", month(0), None), ("SHORT", month(1), 1)),
        min_values=3,
    )
    assert_rows(trend.drop("value"), line, tolerance=0)


def test_no_direction_is_scored_without_both_outcomes_to_learn_from(rows):
    rising = rows(PRICES_SCHEMA, *(("A", month(n), n) for n in range(1, 30)))
    indicators = rows(
        SERIES_SCHEMA,
        *((symbol, month(n), n) for symbol in ("VIX", "US_10Y") for n in range(1, 30)),
    )
    scores = direction_scores(rising, indicators, "2025-01-01")
    assert (scores.columns, scores.collect()) == (
        ["symbol", "date", "went_up", "probability"],
        [],
    )


@pytest.fixture(scope="module")
def drifting_series(rows):
    """Series of very different sizes whose steps persist, beside a constant one and a young one."""
    random = np.random.default_rng(0)
    figures = [("FLAT", month(n, 2021), 1.0) for n in range(1, 60)]
    figures += [("YOUNG", month(n, 2024), n * n) for n in range(1, 24)] + [
        ("S0", month(0, 2021), None)
    ]
    for number in range(30):
        level, step = 0.0, 0.0
        for n in range(1, 60):
            step = 0.6 * step + random.normal() * 10 ** (number % 5)
            level += step
            figures.append((f"S{number}", month(n, 2021), level))
    return rows(SERIES_SCHEMA, *figures)


def test_indicator_forecasts_beat_repeating_the_last_figure(drifting_series):
    score = forecast_errors(forecast_indicators(drifting_series, "2025-01-01")).first()
    assert score.forecast_count == 30 * 11
    assert score.error_ratio < 0.9


def test_an_indicator_forecast_ignores_its_own_and_later_figures(drifting_series):
    altered = when(col("date") >= day("2025-04-01"), 1e12).otherwise(col("value"))
    plain, disturbed = (
        forecast_indicators(series, "2025-01-01")
        .where(col("date") <= day("2025-04-01"))
        .drop("actual")
        for series in (drifting_series, drifting_series.withColumn("value", altered))
    )
    assert_rows(disturbed, plain)


def test_volatility_forecasts_beat_the_last_month_and_ignore_their_own(rows):
    random = np.random.default_rng(0)
    paths = {f"S{n}": random.normal(0, 0.002 * (n + 1), 900) for n in range(20)} | {
        "FROZEN": np.zeros(900)
    }
    bars = rows(
        PRICES_SCHEMA,
        *(
            bar
            for symbol, path in paths.items()
            for bar in price_path(symbol, path, "2023-07-01")
        ),
    )
    gauge = rows(
        SERIES_SCHEMA,
        *(("VIX", month(n), random.uniform(10, 30)) for n in range(1, 37) if n != 26),
    )
    forecasts = forecast_volatility(bars, gauge, "2025-01-01")
    score = forecast_errors(forecasts.where(col("forecast").between(0, 1))).first()
    assert score.forecast_count == 21 * 12
    assert score.error_ratio < 0.9

    later = col("date") >= day("2025-04-01")
    wild_bars = bars.withColumn(
        "adj_close", when(later, dayofmonth("date")).otherwise(col("adj_close"))
    )
    wild_gauge = gauge.withColumn("value", when(later, 900).otherwise(col("value")))
    plain, disturbed = (
        found.where(col("date") <= day("2025-04-01")).drop("actual")
        for found in (
            forecasts,
            forecast_volatility(wild_bars, wild_gauge, "2025-01-01"),
        )
    )
    assert_rows(disturbed, plain)


@pytest.mark.parametrize(
    "query, errors",
    [
        (models.indicator_forecast, models.indicator_forecast_errors),
        (models.volatility_forecast, models.volatility_forecast_errors),
    ],
)
def test_forecasts_of_the_archive_are_finite_and_report_their_errors(
    archive, caplog, query, errors
):
    with caplog.at_level(logging.INFO, "marketloom"):
        forecasts = query(archive.spark, archive.folder).toPandas()
    assert "model_error" in caplog.text and "naive_error" in caplog.text
    assert len(forecasts) and np.isfinite(forecasts.forecast).all()
    misses = (
        forecasts[["forecast", "previous"]]
        .sub(forecasts.actual, axis=0)
        .abs()
        .groupby(forecasts.symbol)
        .sum()
    )
    expected = [
        (symbol, model / naive if naive else None)
        for symbol, model, naive in misses.itertuples()
    ]
    assert_rows(
        errors(archive.spark, archive.folder).select("symbol", "error_ratio"), expected
    )


def test_hidden_regimes_are_recovered_and_do_not_depend_on_other_symbols(rows):
    random = np.random.default_rng(0)
    turbulent = np.arange(900) % 150 >= 100
    switching = price_path(
        "A", random.normal(size=900) * np.where(turbulent, 0.03, 0.01)
    )
    spike = np.r_[np.zeros(1200), 5.0, np.zeros(30)]
    others = [
        *price_path("SPIKE", spike),
        *price_path("FROZEN", np.zeros(99)),
        *price_path("NEW", [0.1, 0.2]),
    ]
    found = hidden_regimes(rows(PRICES_SCHEMA, *switching, *others))
    days = found.toPandas().sort_values("date")
    assert set(days.symbol) == {"A", "SPIKE"}
    assert (
        days[["turbulent_probability", "filtered_probability"]]
        .stack(future_stack=True)
        .between(0, 1)
        .all()
    )

    own = days[days.symbol == "A"]
    assert ((own.regime == "turbulent") == turbulent).mean() > 0.95
    assert ((own.filtered_probability > 0.5) == turbulent).mean() > 0.9
    fitted = own.iloc[0]
    assert (fitted.calm_volatility, fitted.turbulent_volatility) == pytest.approx(
        (0.01, 0.03), rel=0.1
    )
    assert (fitted.calm_persistence, fitted.turbulent_persistence) == pytest.approx(
        (0.99, 0.98), abs=0.015
    )
    assert_rows(
        found.where(col("symbol") == "A"),
        hidden_regimes(rows(PRICES_SCHEMA, *switching)),
    )


def test_regime_fits_have_converged_even_where_there_are_no_regimes():
    returns = np.random.default_rng(0).normal(size=(400, 40))
    model = fitted = regimes._fit(returns)
    for _ in range(300):
        model, _ = regimes._em_step(returns, model)
    assert (
        np.abs(
            regimes._forward_backward(returns, model)[2]
            - regimes._forward_backward(returns, fitted)[2]
        ).max()
        < 0.01
    )


def test_regimes_of_the_archive_separate_large_moves_from_small_ones(archive):
    days = models.hidden_regime_model(archive.spark, archive.folder).toPandas()
    moves = (days.daily_return.abs() / days.calm_volatility).groupby(days.regime).mean()
    assert (days.calm_volatility <= days.turbulent_volatility).all()
    assert moves["turbulent"] > 1.3 * moves["calm"]


@pytest.fixture(scope="module")
def regions(rows):
    """Regions whose production, published 45 days after a month begins, follows their weekly bond yield."""
    random = np.random.default_rng(0)
    loads = []
    catalog = [("LONE", None, "production")]
    for geo in "ABCDEF":
        catalog += [
            (f"YIELD_{geo}", geo, "bond_yield"),
            (f"PROD_{geo}", geo, "production"),
        ]
        for n, level in enumerate(np.cumsum(random.normal(size=30)), start=1):
            weeks = [month(n) + dt.timedelta(days=days) for days in (0, 7, 14, 21)]
            loads += [
                (f"YIELD_{geo}", week, level + random.normal(0, 0.1), str(week), n)
                for week in weeks
            ]
            published = str(month(n) + dt.timedelta(days=45))
            loads.append(
                (
                    f"PROD_{geo}",
                    month(n),
                    100 + 2 * level + random.normal(0, 0.1),
                    published,
                    n,
                )
            )
    loads += [
        ("PROD_A", month(3), None, "2023-09-09", 99),
        ("LONE", month(1), 1.0, "2023-02-01", 1),
        loads[0],
    ]
    return rows(SERIES_LOADS_SCHEMA, *loads), rows(
        "symbol string, geo string, concept string", *catalog
    )


def test_nowcasts_use_faster_series_and_nothing_that_arrives_later(regions):
    loads, catalog = regions
    estimates = nowcast(
        loads, catalog, "2025-01-01", signals=["bond_yield", "sentiment"]
    )
    assert forecast_errors(estimates).first().error_ratio < 0.5

    one_day = estimates.where(
        (col("symbol") == "PROD_A") & (col("as_of") == day("2025-03-10"))
    )
    assert_rows(
        one_day.select("date", "horizon"),
        [(day("2025-02-01"), 1), (day("2025-03-01"), 2)],
    )

    known_then = loads.where(col("ingested_at") < instant("2025-03-16"))
    earlier = nowcast(
        known_then, catalog, "2025-01-01", signals=["bond_yield", "sentiment"]
    )
    assert_rows(
        earlier.drop("actual"),
        estimates.where(col("as_of") < day("2025-03-16")).drop("actual"),
    )


def test_every_open_month_is_estimated_and_a_stray_date_adds_no_days(regions, rows):
    loads, catalog = regions
    ended = loads.where((col("symbol") != "PROD_B") | (col("date") <= month(12)))
    stray = rows(SERIES_LOADS_SCHEMA, ("YIELD_A", "9999-12-01", 1.0, "2025-01-01", 0))
    estimates = nowcast(
        ended.union(stray), catalog, "2025-01-01", signals=["bond_yield"]
    )
    assert estimates.agg(F.max("as_of")).first()[0] == month(30) + dt.timedelta(days=45)
    one_day = estimates.where(
        (col("as_of") == day("2025-03-10")) & col("is_stale") & ~isnull("forecast")
    )
    assert_rows(
        one_day.select("symbol", "horizon"),
        [("PROD_B", horizon) for horizon in range(1, 16)],
    )


def test_the_days_of_a_nowcast_are_made_after_its_last_shuffle(regions):
    plan = get_physical_plan(nowcast(*regions, "2025-01-01", signals=["bond_yield"]))
    shuffled = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert shuffled and not any("day#" in columns for columns in shuffled)


def test_signals_are_not_shuffled_again_for_every_target_series(regions):
    plan = get_physical_plan(nowcast(*regions, "2025-01-01", signals=["bond_yield"]))
    shuffled = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    with_signals = [columns for columns in shuffled if "bond_yield#" in columns]
    assert len(with_signals) == 1 and "symbol#" not in with_signals[0]


def test_a_crowded_region_is_shared_by_tasks_and_gets_the_same_estimates(
    regions, monkeypatch
):
    loads, catalog = regions
    one_region = catalog.withColumn(
        "geo", when(col("symbol") == "PROD_F", "NO_SIGNALS").otherwise("A")
    )
    expected = nowcast(
        loads, one_region, "2025-01-01", signals=["bond_yield"]
    ).collect()
    assert {row.geo for row in expected} == {"A", "NO_SIGNALS"}
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", len(expected) // 8)
    estimates = nowcast(loads, one_region, "2025-01-01", signals=["bond_yield"])
    placed = estimates.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in placed if row.geo == "A"}) > 1
    assert_rows(estimates, expected)


def test_more_examples_get_more_tasks_and_the_same_estimates(
    spark, regions, monkeypatch
):
    expected = nowcast(*regions, "2025-01-01", signals=["bond_yield"]).collect()
    tasks = spark.sparkContext.defaultParallelism + 4
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", len(expected) // tasks)
    estimates = nowcast(*regions, "2025-01-01", signals=["bond_yield"])
    assert estimates.rdd.getNumPartitions() >= tasks
    assert_rows(estimates, expected)


def test_what_a_nowcast_stores_grows_with_the_loads_and_not_with_the_days(
    regions, monkeypatch
):
    loads, catalog = regions
    sizes = []

    def counted(rows):
        stored = cut_lineage(rows)
        sizes.append(stored.count())
        return stored

    for name in ("cut_lineage", "store_columns"):
        monkeypatch.setattr(f"marketloom.models.nowcast.{name}", counted)
    nowcast(loads, catalog, "2025-01-01", signals=["bond_yield"])
    assert 0 < max(sizes) < 2 * loads.count()


def test_a_daily_series_has_one_vintage_a_day_and_none_before_a_month_begins(rows):
    days = [day("2025-01-01") + dt.timedelta(days=n) for n in range(59)]
    readings = (("POWER", date, date, float(n)) for n, date in enumerate(days))
    vintages = monthly_vintages(
        rows("symbol string, date date, known_on date, value double", *readings)
    )
    january = [(days[0], days[n], n / 2, None) for n in range(31)]
    february = [
        (days[31], days[n], (31 + n) / 2, (31 + n) / 2 - 15) for n in range(31, 59)
    ]
    march = [(day("2025-03-01"), day("2025-03-01"), None, None)]
    assert_rows(vintages.drop("symbol"), january + february + march)


def test_gauges_that_are_not_catalogued_inform_the_nowcast(regions):
    loads, catalog = regions
    is_gauge = col("symbol").startswith("YIELD")
    gauges = loads.where(is_gauge).withColumns(
        {"geo": substring("symbol", -1, 1), "concept": lit("power_use")}
    )
    estimates = nowcast_with_gauges(
        loads.where(~is_gauge), catalog.where(~is_gauge), gauges, "2025-01-01"
    )
    assert forecast_errors(estimates).first().error_ratio < 0.5


@pytest.mark.parametrize(
    "query", [models.mixed_frequency_nowcast, models.activity_nowcast]
)
def test_nowcasts_of_the_archive_are_finite_and_one_per_series_day_and_month(
    archive, query
):
    estimates = query(archive.spark, archive.folder).toPandas()
    assert set(estimates.concept) == {"production", "inflation"}
    assert np.isfinite(estimates.forecast).all()
    assert not estimates.duplicated(["symbol", "as_of", "date"]).any()


def test_nowcast_errors_score_both_models_on_the_same_figures(archive):
    errors = models.nowcast_errors(archive.spark, archive.folder).toPandas()
    counts = errors.pivot(
        index=["concept", "horizon"], columns="signals", values="forecast_count"
    )
    assert counts.shape[1] == 2 and (counts.nunique(axis=1) == 1).all()
    assert np.isfinite(errors.model_error).all()
