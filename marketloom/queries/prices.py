"""Analytical queries on daily prices."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics import performance
from marketloom.analytics.revisions import rebase_adjusted_closes, restatements
from marketloom.operators import bars
from marketloom.operators.returns import trailing_returns
from marketloom.sources.archive import Archive


def trailing_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 1-, 3- and 12-month and year-to-date returns for each month-end price."""
    return trailing_returns(Archive(spark, folder).read("daily_bars"))


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and quarterly bars."""
    return bars.resample_bars(Archive(spark, folder).current_bars())


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the changes in each price load and the date from which returns must be recomputed."""
    return restatements(Archive(spark, folder).read("daily_bars"))


def rebase_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rebase adjusted closes to a common dividend basis so that returns do not jump between loads."""
    return rebase_adjusted_closes(Archive(spark, folder).read("daily_bars"))


def rolling_price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily price with its moving averages, rolling volatility and 52-week high and low."""
    return performance.rolling_statistics(Archive(spark, folder).current_bars())


def maximum_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and its recovery date."""
    return performance.maximum_drawdown(Archive(spark, folder).current_bars())


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted daily index per sector, with counts of advancers and decliners."""
    archive = Archive(spark, folder)
    return performance.sector_index(archive.current_bars(), archive.read("instruments"))


def top_monthly_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five and bottom five instruments by return for each month and sector."""
    archive = Archive(spark, folder)
    return performance.top_movers(
        archive.read("daily_bars"), archive.read("instruments")
    )


def benchmark_beta(
    spark: SparkSession, folder: str, benchmark: str = performance.MARKET_INDEX
) -> DataFrame:
    """Compute each instrument's rolling beta and correlation against the benchmark index."""
    return performance.rolling_beta(Archive(spark, folder).current_bars(), benchmark)
