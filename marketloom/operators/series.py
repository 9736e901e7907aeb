"""Long-format time series of (symbol, date, value): unions, monthly resampling and year-over-year change.

Inputs have one row per symbol and date, so a symbol's window partition is bounded by the number of dates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    concat,
    first,
    lag,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from marketloom.functions.dates import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    month_number,
    month_start,
)
from marketloom.functions.numbers import percent_change
from marketloom.operators.joins import join_lookup

YOY_LAG_ROWS = 12
BUCKET_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Economic concepts pivoted into columns of the regional table.
CONCEPTS = (
    "volatility",
    "bond_yield",
    "policy_rate",
    "price_index",
    "inflation",
    "production",
    "sentiment",
)


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by symbol and any additional keys, ordered by date."""
    return Window.partitionBy("symbol", *keys).orderBy("date")


def tagged_union(
    dfs: Sequence[DataFrame],
    tags: Sequence[str],
    columns: Sequence[str],
    tag_col: str = "source",
) -> DataFrame:
    """Union the given columns of several DataFrames, tagging each row with its source. Duplicates are kept."""
    if not dfs:
        raise ValueError("a union needs at least one input")
    if len(dfs) != len(tags):
        raise ValueError(f"{len(tags)} tags for {len(dfs)} inputs")
    tagged = (
        df.select(lit(tag).alias(tag_col), *columns) for df, tag in zip(dfs, tags)
    )
    return reduce(DataFrame.unionByName, tagged)


def previous_month_value(value_col: str) -> Column:
    """Return a monthly series' value for the previous calendar month, or null if that month is missing."""
    is_consecutive = lag("date").over(series_window()) == add_months("date", -1)
    return when(is_consecutive, lag(value_col).over(series_window()))


def pct_change_over_rows(value_col: str, lag_rows: int, *keys: str) -> Column:
    """Compute the percent change from the symbol's value ``lag_rows`` rows earlier; gaps shift the base period."""
    return percent_change(
        value_col, lag(value_col, lag_rows).over(series_window(*keys))
    )


def pct_change_over_months(value_col: str, lag_months: int) -> Column:
    """Compute a monthly series' percent change over ``lag_months`` calendar months; null if the base is missing."""
    base_window = (
        Window.partitionBy("symbol")
        .orderBy(month_number("date"))
        .rangeBetween(-lag_months, -lag_months)
    )
    return percent_change(value_col, first(value_col).over(base_window))


def yoy_where(condition: Column, *keys: str) -> Column:
    """Return the percent change in ``value`` over twelve rows where ``condition`` holds, otherwise ``value``."""
    return when(
        condition, pct_change_over_rows("value", YOY_LAG_ROWS, *keys)
    ).otherwise(col("value"))


def monthly_summary(series: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by symbol and month: ``mean`` and ``observation_count`` of non-null values, and the ``last`` value."""
    return (
        series.withColumnRenamed("date", "observed")
        .groupBy("symbol", *keys, month_start("observed").alias("date"))
        .agg(
            avg("value").alias("mean"),
            max_by("value", "observed").alias("last"),
            F.count("value").alias("observation_count"),
        )
    )


def monthly_means(series: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot to one row per month, with a column holding the mean of each given symbol."""
    return (
        series.where(col("symbol").isin(list(symbols)))
        .groupBy(month_start("date").alias("date"))
        .agg(
            *(
                avg(when(col("symbol") == name, col("value"))).alias(name)
                for name in symbols
            )
        )
    )


def monthly_series(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep series whose catalog frequency is monthly."""
    return join_lookup(
        series, catalog.where(col("frequency") == "monthly"), ["symbol"], "left_semi"
    )


def align_monthly(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resample every catalog series to monthly frequency using its ``panel_rule``.

    ``mean`` averages the month and any other rule takes its last value. ``yoy`` then replaces the
    level with its percent change over twelve rows, as series ``<symbol>_YOY``.
    """
    rule = col("panel_rule")
    return (
        monthly_summary(series)
        .join(catalog.select("symbol", "panel_rule"), "symbol")
        .withColumn("value", when(rule == "mean", col("mean")).otherwise(col("last")))
        .select(
            "symbol",
            concat("symbol", when(rule == "yoy", "_YOY").otherwise("")).alias("series"),
            "date",
            yoy_where(rule == "yoy").alias("value"),
            "observation_count",
        )
    )


def compare_yoy_bases(series: DataFrame) -> DataFrame:
    """Compute the year-over-year change of month-end values by calendar month and by a twelve-row lag.

    ``base_shifted`` flags months where a gap makes the row lag select the wrong base month.
    """
    lagged_date = lag("date", YOY_LAG_ROWS).over(series_window())
    return (
        monthly_summary(series)
        .withColumnRenamed("last", "value")
        .select(
            "symbol",
            "date",
            "value",
            pct_change_over_months("value", 12).alias("yoy_calendar"),
            pct_change_over_rows("value", YOY_LAG_ROWS).alias("yoy_rows"),
            coalesce(lagged_date != add_months("date", -12), lit(False)).alias(
                "base_shifted"
            ),
        )
    )


def pivot_regions(
    series: DataFrame, catalog: DataFrame, concepts: Sequence[str] = CONCEPTS
) -> DataFrame:
    """Pivot to one row per region and month, with the monthly mean of each concept as a column.

    If a region has several series for a concept, the first symbol in sort order with a row that month is used.
    """
    regional_catalog = catalog.where(
        col("geo").isNotNull() & col("concept").isin(list(concepts))
    )
    agg_exprs = [
        min_by("mean", when(col("concept") == name, col("symbol"))).alias(name)
        for name in concepts
    ]
    means = monthly_summary(series).join(
        regional_catalog.select("symbol", "geo", "concept"), "symbol"
    )
    return means.groupBy("geo", "date").agg(*agg_exprs)


def bucket_means(
    df: DataFrame, time_col: str, measure: str, units: Sequence[str]
) -> DataFrame:
    """Compute ``mean_<measure>`` and ``<measure>_count`` per ``unit``, symbol and UTC ``bucket``.

    The input is scanned once, for the finest unit. Coarser units roll up its sums and counts, so they
    average the original rows rather than the finer-grained means.
    """
    if not units or set(units) - set(BUCKET_SECONDS):
        raise ValueError(
            f"units must be among {list(BUCKET_SECONDS)}, not {list(units)}"
        )
    rollup = df.where(col(time_col).isNotNull()).select(
        "symbol",
        col(time_col).alias("bucket"),
        col(measure).alias("total"),
        col(measure).isNotNull().cast("bigint").alias("count"),
    )
    means = []
    for unit in sorted(set(units), key=BUCKET_SECONDS.get):
        rollup = rollup.groupBy(
            "symbol", floor_time("bucket", BUCKET_SECONDS[unit]).alias("bucket")
        ).agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        mean = try_divide("total", "count").alias(f"mean_{measure}")
        count = col("count").alias(f"{measure}_count")
        means.append(
            rollup.select(lit(unit).alias("unit"), "symbol", "bucket", mean, count)
        )
    return reduce(DataFrame.unionByName, means)
