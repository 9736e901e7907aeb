"""One-step-ahead forecasts of indicators and volatility.

Individual series are short, so each is scaled separately and one pooled model is trained on all of them.
Training excludes data dated on or after ``test_from``, and each forecast uses only earlier observations.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    stddev_samp,
    try_divide,
    when,
)

from marketloom.analytics.relations import VOLATILITY_GAUGE
from marketloom.functions.dates import as_date, month_start
from marketloom.functions.numbers import clamp
from marketloom.models.linear import pooled_prediction
from marketloom.operators.joins import join_by_month
from marketloom.operators.returns import daily_returns
from marketloom.operators.series import (
    series_window,
    previous_month_value,
    monthly_summary,
)
from marketloom.session import cut_lineage

# Scaled steps and log ratios are clamped to these bounds so that a bad value cannot distort the pooled model.
MAX_STEP = 4.0
MAX_LOG_RATIO = 2.0


def forecast_indicators(
    indicators: DataFrame,
    test_from: str | dt.date,
    lags: Sequence[int] = (1, 2, 3, 12),
    min_values: int = 24,
) -> DataFrame:
    """Forecast each observation from ``test_from`` onwards, alongside its ``actual`` and ``previous`` values.

    The model predicts the next step (first difference) from lagged steps and their expanding mean, all in
    units of ``scale``, the series' mean absolute step in the training period. A series needs at least
    ``min_values`` observations in that period, and they must not all be equal.
    """
    is_test = col("date") >= as_date(test_from)
    symbol_window = Window.partitionBy("symbol")
    prior_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    change = col("actual") - col("previous")
    features = {f"step_{lag}": F.lag("step", lag).over(series_window()) for lag in lags}
    features["drift"] = avg("step").over(prior_window)
    examples = cut_lineage(
        indicators.where(col("value").isNotNull())
        .select(
            "symbol",
            "date",
            col("value").alias("actual"),
            F.lag("value").over(series_window()).alias("previous"),
        )
        .withColumn("scale", avg(when(~is_test, F.abs(change))).over(symbol_window))
        .withColumn("training_values", count_if(~is_test).over(symbol_window))
        .where((col("training_values") >= min_values) & (col("scale") > 0))
        .withColumn("step", clamp(change / col("scale"), MAX_STEP))
        .withColumns(features)
        .fillna(0.0, list(features))
    )
    predicted_step = pooled_prediction(examples.where(~is_test), list(features), "step")
    forecast = col("previous") + col("scale") * predicted_step
    return examples.where(is_test).select(
        "symbol", "date", "actual", "previous", forecast.alias("forecast"), "scale"
    )


def _log_ratio(value: Column | str, baseline: Column | str) -> Column:
    return clamp(log(try_divide(value, baseline)), MAX_LOG_RATIO)


def forecast_volatility(
    bars: DataFrame,
    indicators: DataFrame,
    test_from: str | dt.date,
    min_returns: int = 15,
) -> DataFrame:
    """Forecast monthly volatility from ``test_from`` onwards, alongside the ``actual`` and ``previous`` values.

    Monthly volatility is the sample standard deviation of at least ``min_returns`` daily returns. The
    model predicts its log ratio to the instrument's long-run level, using the equivalent log ratios of
    the previous month's volatility and of the volatility gauge as features.
    """
    gauge_baseline = avg("mean").over(series_window())
    gauge = monthly_summary(
        indicators.where((col("symbol") == VOLATILITY_GAUGE) & (col("value") > 0))
    ).select(
        add_months("date", 1).alias("date"),
        _log_ratio("mean", gauge_baseline).alias("gauge_mean"),
        _log_ratio("last", gauge_baseline).alias("gauge_last"),
    )
    long_run = exp(
        avg(log("actual")).over(
            series_window().rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    monthly_volatility = (
        daily_returns(bars)
        .groupBy("symbol", month_start("date").alias("date"))
        .agg(stddev_samp("daily_return").alias("actual"), count("*").alias("returns"))
        .where(col("returns") >= min_returns)
        .withColumn("previous", previous_month_value("actual"))
        .withColumn("long_run", coalesce(long_run, lit(0.0)))
        .where(col("previous").isNotNull())
        .withColumns(
            {
                "excess": _log_ratio("actual", "long_run"),
                "last_excess": _log_ratio("previous", "long_run"),
            }
        )
    )
    features = ["last_excess", "gauge_mean", "gauge_last"]
    examples = cut_lineage(
        join_by_month(monthly_volatility, gauge).fillna(0.0, features)
    )
    is_test = col("date") >= as_date(test_from)
    predicted_excess = pooled_prediction(examples.where(~is_test), features, "excess")
    forecast = col("long_run") * exp(clamp(predicted_excess, MAX_LOG_RATIO))
    return examples.where(is_test).select(
        "symbol", "date", "actual", "previous", forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare the model's mean absolute error with that of a naive forecast that repeats the previous value.

    Errors are divided by ``scale`` if that column is present. An ``error_ratio`` below 1 means that
    the model outperforms the naive forecast.
    """
    scale = col("scale") if "scale" in forecasts.columns else lit(1.0)
    model_mae, naive_mae = (
        avg(F.abs(col("actual") - col(name)) / scale)
        for name in ("forecast", "previous")
    )
    return (
        forecasts.where(col("actual").isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("forecast_count"),
            model_mae.alias("model_error"),
            naive_mae.alias("naive_error"),
            try_divide(model_mae, naive_mae).alias("error_ratio"),
        )
    )
