"""Dashboard jobs that publish gold tables from the archive and then query them.

Each query takes its dashboard's parameters as keyword arguments; see ``_DEFAULT_PARAMETERS`` for the defaults.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date

from marketloom.functions.dates import DAY
from marketloom.operators.facts import PANEL_FACT_RULES
from marketloom.operators.selection import move_columns_to_end
from marketloom.operators.versions import deduplicate_loads
from marketloom.plans.gold import run_gold
from marketloom.plans.serving import DASHBOARDS, Dashboard, serve_dashboard
from marketloom.plans.silver import MONTH_PARTITION_COLUMNS
from marketloom.sources.archive import Archive
from marketloom.sources.lakehouse import GOLD, Lakehouse
from marketloom.streaming.replay import filter_by_arrival

_DEFAULT_PARAMETERS = {
    "compare_indicators": {
        "symbol": "CPI_US",
        "compare_symbol": "US_10Y",
        "start": "2023-06-01",
        "end": "2025-10-01",
    },
    "price_history": {"symbol": "QVXA", "start": "2024-01-02", "end": "2025-12-31"},
    "intraday_history": {"symbol": "QVXA"},
    "return_vs_indicator": {
        "symbol": "LUMQ.EX",
        "start": "2023-12-01",
        "end": "2025-12-01",
    },
}

# The (x, y) columns that each dashboard plots. If x is None, the x-axis is time.
_AXES = {
    "compare_indicators": (None, "value"),
    "price_history": (None, "close"),
    "intraday_history": (None, "close"),
    "return_vs_indicator": ("VIX", "market_return"),
}


def _publish_facts(
    lake: Lakehouse,
    archive: Archive,
    fact_names: Collection[str],
    loaded_before: str | None = None,
    received_before: str | None = None,
) -> None:
    """Fully rebuild facts for all symbols as of the arrival cutoffs. Publishing the panel also rebuilds its two inputs."""

    def read_snapshot(table_name: str) -> DataFrame:
        return deduplicate_loads(
            filter_by_arrival(
                archive.read(table_name), "ingested_at", None, loaded_before
            )
        )

    if {"daily_prices", "monthly_panel"} & set(fact_names):
        run_gold(lake, "daily_prices", inputs={"bars": read_snapshot("daily_bars")})
    if {"indicator_series", "monthly_panel"} & set(fact_names):
        inputs = {"indicators": read_snapshot("indicator_values")}
        run_gold(
            lake,
            "indicator_series",
            inputs=inputs,
            fixed_rules=PANEL_FACT_RULES,
            keep_unlisted=True,
        )
    if "monthly_panel" in fact_names:
        run_gold(lake, "monthly_panel")
    if "intraday_candles" in fact_names:
        trades = filter_by_arrival(
            archive.read("trades"), "received_at", None, received_before
        )
        run_gold(lake, "intraday_candles", inputs={"trades": trades})


def _build_dashboard(archive: Archive, dashboard: str, **parameters: str) -> Dashboard:
    lake = Lakehouse.scratch(archive.spark)
    _publish_facts(lake, archive, [DASHBOARDS[dashboard][1]])
    return serve_dashboard(
        lake, dashboard, **_DEFAULT_PARAMETERS[dashboard] | parameters
    )


def _get_dashboard_points(lake: Lakehouse, dashboard: str) -> DataFrame:
    detail_df, (x_col, y_col) = (
        serve_dashboard(lake, dashboard, **_DEFAULT_PARAMETERS[dashboard]).detail,
        _AXES[dashboard],
    )
    midnight_utc = timestamp_seconds(unix_date("date").cast("bigint") * DAY)
    return detail_df.select(
        lit(dashboard).alias("dashboard"),
        "row_no",
        "symbol",
        (midnight_utc if "date" in detail_df.columns else col("trade_timestamp")).alias(
            "point_time"
        ),
        (col(x_col) if x_col else lit(None)).cast("double").alias("x"),
        col(y_col).alias("y"),
    )


def dashboards_from_gold(
    spark: SparkSession,
    folder: str,
    loaded_before: str = "2025-07-01",
    received_before: str = "2026-01-01",
) -> DataFrame:
    """Return the data points of all four dashboards for two gold snapshots: one as of the cutoffs, one from all rows."""
    archive = Archive(spark, folder)
    lake = Lakehouse.scratch(spark)
    snapshots_table = lake.table(GOLD, "dashboard_editions")
    for snapshot_id, cutoffs in enumerate(
        [(loaded_before, received_before), ()], start=1
    ):
        _publish_facts(
            lake, archive, [fact_name for _, fact_name in DASHBOARDS.values()], *cutoffs
        )
        points_df = reduce(
            DataFrame.union,
            (_get_dashboard_points(lake, dashboard) for dashboard in DASHBOARDS),
        )
        snapshots_table.append(points_df.select(lit(snapshot_id).alias("edition"), "*"))
    return snapshots_table.read()


def compare_indicators(
    spark: SparkSession, folder: str, **parameters: str
) -> DataFrame:
    """Return two indicators over a date range, newest first. US CPI is shown as year-over-year change."""
    return _build_dashboard(
        Archive(spark, folder), "compare_indicators", **parameters
    ).detail


def compare_indicators_chart(
    spark: SparkSession, folder: str, **parameters: str
) -> DataFrame:
    """Return chart data for the two compared indicators: mean value per day."""
    return _build_dashboard(
        Archive(spark, folder), "compare_indicators", **parameters
    ).chart


def price_history(spark: SparkSession, folder: str, **parameters: str) -> DataFrame:
    """Return an instrument's daily bars over a date range, newest first."""
    return _build_dashboard(
        Archive(spark, folder), "price_history", **parameters
    ).detail


def price_history_chart(
    spark: SparkSession, folder: str, **parameters: str
) -> DataFrame:
    """Return chart data for an instrument's price history: mean close per day."""
    return _build_dashboard(Archive(spark, folder), "price_history", **parameters).chart


def intraday_history(spark: SparkSession, folder: str, **parameters: str) -> DataFrame:
    """Return an instrument's five-minute candles in chronological order, including the latest."""
    return _build_dashboard(
        Archive(spark, folder), "intraday_history", **parameters
    ).detail


def intraday_history_chart(
    spark: SparkSession, folder: str, **parameters: str
) -> DataFrame:
    """Return chart data for an instrument's candles: mean close per minute."""
    return _build_dashboard(
        Archive(spark, folder), "intraday_history", **parameters
    ).chart


def return_vs_indicator(
    spark: SparkSession, folder: str, **parameters: str
) -> DataFrame:
    """Return scatter plot points of an instrument's monthly returns against an indicator (VIX by default)."""
    return _build_dashboard(
        Archive(spark, folder), "return_vs_indicator", **parameters
    ).chart


def panel_history(spark: SparkSession, folder: str, **parameters: str) -> DataFrame:
    """Return the full panel rows underlying an instrument's scatter plot, newest first."""
    return move_columns_to_end(
        _build_dashboard(
            Archive(spark, folder), "return_vs_indicator", **parameters
        ).detail,
        MONTH_PARTITION_COLUMNS,
    )
