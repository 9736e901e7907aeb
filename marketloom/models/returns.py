"""Models that explain and predict monthly returns from economic indicators."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, col, lit

from marketloom.analytics.relations import LEVEL_INDICATORS
from marketloom.functions.dates import as_date
from marketloom.models.linear import fit_ridge
from marketloom.operators.joins import join_by_month
from marketloom.operators.returns import non_null_monthly_returns
from marketloom.operators.series import previous_month_value, monthly_means
from marketloom.session import cut_lineage


def indicator_sensitivities(
    bars: DataFrame,
    indicators: DataFrame,
    symbols: Sequence[str] = LEVEL_INDICATORS,
    min_months: int = 18,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of each instrument's monthly return on the same month's indicator means.

    Each coefficient column is named after its indicator. Only months with every indicator are used.
    """
    examples = join_by_month(
        non_null_monthly_returns(bars), monthly_means(indicators, symbols), "inner"
    )
    models = fit_ridge(examples, symbols, "market_return", ["symbol"], penalty)
    return models.where(col("example_count") >= min_months).select(
        "symbol",
        col("example_count").alias("month_count"),
        "intercept",
        *(col("weights")[index].alias(name) for index, name in enumerate(symbols)),
        "rmse",
    )


def direction_scores(
    bars: DataFrame,
    indicators: DataFrame,
    test_from: str | dt.date,
    symbols: Sequence[str] = ("VIX", "US_10Y"),
    penalty: float = 0.005,
) -> DataFrame:
    """Predict the ``probability`` of a positive return for each month from ``test_from``, with label ``went_up``.

    One logistic regression is trained on all instruments' earlier months. Its features are the previous
    calendar month's return and indicator means, unscaled, and it minimises the mean log loss plus
    ``penalty`` times the squared weights. The result is empty unless the training set contains both classes.
    """
    returns = non_null_monthly_returns(bars).withColumn(
        "last_return", previous_month_value("market_return")
    )
    lagged_means = monthly_means(indicators, symbols).withColumn(
        "date", add_months("date", 1)
    )
    feature_cols = ["last_return", *symbols]
    examples = cut_lineage(
        join_by_month(returns, lagged_means, "inner")
        .dropna(subset=feature_cols)
        .select(
            "symbol",
            "date",
            (col("market_return") > 0).alias("went_up"),
            array_to_vector(array(*feature_cols)).alias("features"),
        )
    )
    is_test = col("date") >= as_date(test_from)
    training = examples.where(~is_test).withColumn(
        "label", col("went_up").cast("double")
    )
    if training.select("label").distinct().count() < 2:
        return (
            examples.limit(0)
            .drop("features")
            .withColumn("probability", lit(None).cast("double"))
        )
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, maxIter=200, tol=1e-14
    )
    predictions = estimator.fit(training).transform(examples.where(is_test))
    return predictions.select(
        "symbol",
        "date",
        "went_up",
        vector_to_array("probability")[1].alias("probability"),
    )
