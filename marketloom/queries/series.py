"""Indicator series queries: unions, monthly alignment, pivots and point-in-time views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.analytics.revisions import (
    point_in_time_panel,
    release_schedule,
    revision_history,
    revision_summary,
)
from marketloom.functions.dates import calendar_parts, utc_date
from marketloom.operators.series import (
    align_monthly,
    compare_yoy_bases,
    monthly_series,
    pivot_regions,
    tagged_union,
)
from marketloom.sources.archive import Archive


def tagged_series_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union all price, indicator and trade rows into one long-format table, tagged by source."""
    archive = Archive(spark, folder)
    source_dfs = [
        archive.read("daily_bars").withColumnRenamed("adj_close", "value"),
        archive.read("indicator_values"),
        archive.read("trades").withColumns(
            {"date": utc_date("trade_timestamp"), "value": col("price")}
        ),
    ]
    union_df = tagged_union(
        source_dfs, ["prices", "indicators", "trades"], ["symbol", "date", "value"]
    )
    return union_df.withColumns(calendar_parts("date"))


def align_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each catalogued daily or monthly indicator to monthly frequency using its catalog rule."""
    archive = Archive(spark, folder)
    return align_monthly(archive.current_indicators(), archive.read("series_catalog"))


def pivot_regional_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot indicators to one row per region and month, with a column for each concept."""
    archive = Archive(spark, folder)
    return pivot_regions(archive.current_indicators(), archive.read("series_catalog"))


def calendar_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly indicators' year-over-year change by calendar and by row lag, flagging base mismatches."""
    archive = Archive(spark, folder)
    return compare_yoy_bases(
        monthly_series(archive.current_indicators(), archive.read("series_catalog"))
    )


def indicator_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every published version of each observation with its validity interval."""
    return revision_history(Archive(spark, folder).read("indicator_values"))


def indicator_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the frequency and size of revisions to each indicator's first releases."""
    return revision_summary(Archive(spark, folder).read("indicator_values"))


def indicator_release_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each indicator's next release date and report overdue feeds."""
    return release_schedule(Archive(spark, folder).read("indicator_values"))


def point_in_time_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join each daily price to the values of the seven panel indicators known as of that date."""
    archive = Archive(spark, folder)
    return point_in_time_panel(archive.current_bars(), archive.read("indicator_values"))
