"""Queries that resolve the archived backfill requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.operators.backfills import (
    answer_date_requests,
    answer_month_requests,
    expand_month_requests,
)
from marketloom.operators.series import tagged_union
from marketloom.operators.versions import LOAD_ORDER, SERIES_KEY
from marketloom.sources.archive import Archive


def _read_monthly_requests(archive: Archive) -> DataFrame:
    return archive.read("load_requests").where(col("feed") == "cube")


def select_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows for each price or observation request: a bounded range, an open-ended range or the latest row."""
    archive = Archive(spark, folder)
    prices = archive.read("daily_bars").withColumnRenamed("adj_close", "value")
    columns = [*SERIES_KEY, "value", *LOAD_ORDER]
    loads = tagged_union(
        [prices, archive.read("indicator_values")], ["prices", "list"], columns, "feed"
    )
    return answer_date_requests(archive.read("load_requests"), loads)


def expand_period_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly request's status, expanding valid requests to one row per specified month."""
    return expand_month_requests(_read_monthly_requests(Archive(spark, folder)))


def select_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indicator values for each monthly request: a list of months, a range or the full history."""
    archive = Archive(spark, folder)
    return answer_month_requests(
        _read_monthly_requests(archive), archive.read("indicator_values")
    )
