"""Queries that fit models to the archived data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.models import peers
from marketloom.models.factor import principal_factor
from marketloom.models.forecasts import (
    forecast_errors,
    forecast_indicators,
    forecast_volatility,
)
from marketloom.models.neighbors import similar_instruments
from marketloom.models.nowcast import nowcast, nowcast_with_gauges
from marketloom.models.regimes import hidden_regimes
from marketloom.models.returns import direction_scores, indicator_sensitivities
from marketloom.models.risk import risk_clusters
from marketloom.models.smoothing import exponential_trend, hodrick_prescott
from marketloom.operators.series import monthly_series, tagged_union
from marketloom.sources.archive import Archive

TEST_FROM = "2025-01-01"

logger = logging.getLogger(__name__)


def _read_monthly_indicators(archive: Archive) -> DataFrame:
    return monthly_series(archive.current_indicators(), archive.read("series_catalog"))


def _log_forecast_errors(
    forecasts: DataFrame, model_name: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Log model and naive baseline test errors if INFO is enabled, and return the forecasts without ``scale``."""
    if logger.isEnabledFor(logging.INFO):
        for metrics in forecast_errors(forecasts, group_columns).collect():
            logger.info("%s: %s", model_name, metrics.asDict())
    return forecasts.drop("scale")


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each instrument's top three peers by daily return correlation."""
    archive = Archive(spark, folder)
    return peers.correlated_peers(archive.current_bars(), archive.read("instruments"))


def comovement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster instruments into connected components of strongly correlated peers."""
    archive = Archive(spark, folder)
    return peers.comovement_clusters(
        archive.current_bars(), archive.read("instruments")
    )


def approx_similar_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Find each instrument's five approximate nearest neighbors across the market by daily returns."""
    return similar_instruments(Archive(spark, folder).current_bars())


def exponential_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility over each instrument's full price history."""
    return exponential_trend(Archive(spark, folder).current_bars())


def indicator_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each monthly indicator's long-run trend with the Hodrick-Prescott filter."""
    return hodrick_prescott(_read_monthly_indicators(Archive(spark, folder)))


def principal_market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's loading on the first principal component of daily returns."""
    return principal_factor(Archive(spark, folder).current_bars())


def indicator_sensitivity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a multiple regression of monthly returns on five indicators for each instrument."""
    archive = Archive(spark, folder)
    return indicator_sensitivities(
        archive.read("daily_bars"), archive.current_indicators()
    )


def return_direction_model(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Train on all instruments and predict the probability of a positive monthly return in the test period."""
    archive = Archive(spark, folder)
    return direction_scores(
        archive.read("daily_bars"), archive.current_indicators(), test_from
    )


def indicator_forecast(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Forecast each monthly indicator one step ahead over the test period."""
    forecasts = forecast_indicators(
        _read_monthly_indicators(Archive(spark, folder)), test_from
    )
    return _log_forecast_errors(forecasts, "indicator forecast")


def indicator_forecast_errors(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Compare each monthly indicator's forecast error with a naive last-value baseline."""
    return forecast_errors(
        forecast_indicators(
            _read_monthly_indicators(Archive(spark, folder)), test_from
        ),
        ["symbol"],
    )


def volatility_forecast(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Forecast each instrument's next-month volatility over the test period."""
    archive = Archive(spark, folder)
    forecasts = forecast_volatility(
        archive.current_bars(), archive.current_indicators(), test_from
    )
    return _log_forecast_errors(forecasts, "volatility forecast")


def volatility_forecast_errors(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Compare each instrument's volatility forecast error with a naive previous-month baseline."""
    archive = Archive(spark, folder)
    forecasts = forecast_volatility(
        archive.current_bars(), archive.current_indicators(), test_from
    )
    return forecast_errors(forecasts, ["symbol"])


def instrument_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group instruments into four clusters by return and risk."""
    return risk_clusters(Archive(spark, folder).current_bars())


def hidden_regime_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit low- and high-volatility regimes per instrument and estimate the daily high-volatility probability."""
    return hidden_regimes(Archive(spark, folder).current_bars())


def mixed_frequency_nowcast(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Nowcast each region's unpublished production and inflation daily using point-in-time data."""
    archive = Archive(spark, folder)
    estimates = nowcast(
        archive.read("indicator_values"), archive.read("series_catalog"), test_from
    )
    return _log_forecast_errors(estimates, "nowcast", ["concept", "horizon"])


def activity_nowcast(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Extend the nowcast with daily regional activity indicators: power use, freight, retail prices and visits."""
    tables = map(
        Archive(spark, folder).read,
        ["indicator_values", "series_catalog", "activity_values"],
    )
    return _log_forecast_errors(
        nowcast_with_gauges(*tables, test_from),
        "activity nowcast",
        ["concept", "horizon"],
    )


def nowcast_errors(
    spark: SparkSession, folder: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Compare nowcast and naive last-value errors by concept and horizon, with and without activity indicators."""
    loads, catalog, activity_values = map(
        Archive(spark, folder).read,
        ["indicator_values", "series_catalog", "activity_values"],
    )
    estimates = nowcast(loads, catalog, test_from), nowcast_with_gauges(
        loads, catalog, activity_values, test_from
    )
    errors = [forecast_errors(df, ["concept", "horizon"]) for df in estimates]
    return tagged_union(
        errors, ["indicators", "indicators and gauges"], errors[0].columns, "signals"
    )
