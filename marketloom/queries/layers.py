"""Queries that build silver and gold tables and run end-to-end pipelines from the archive."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import as_date
from marketloom.operators import facts
from marketloom.operators.bars import BAR_FIELDS, adjust_bars
from marketloom.operators.candles import CANDLE_FIELDS
from marketloom.operators.cubes import PUBLICATION_COLUMNS
from marketloom.operators.selection import Between, move_columns_to_end
from marketloom.operators.series import tagged_union
from marketloom.operators.versions import deduplicate_loads, latest_by_date
from marketloom.plans.bronze import run_bronze
from marketloom.plans.gold import SILVER_BARS, Fact, run_gold
from marketloom.plans.paths import run_batch_path, run_live_path
from marketloom.plans.silver import (
    HOUR_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    INFLATION_CODES,
    PRODUCTION_CODES,
    SENTIMENT_CODES,
    refresh_dataset,
    run_silver,
)
from marketloom.sources.archive import Archive
from marketloom.sources.lakehouse import GOLD, SILVER, Lakehouse
from marketloom.streaming.replay import filter_by_arrival
from marketloom.streaming.windows import LIVE_WATERMARK

_DAY_PARTITION_COLUMNS = ("year", "month", "day")


def silver_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse observation lists into one typed row per series and date, keeping the latest document's value."""
    archive = Archive(spark, folder)
    lake = Lakehouse.scratch(spark)
    source = archive.document_source("observation_docs")
    catalog = archive.read("series_catalog")
    return refresh_dataset(
        lake, "list", "observations", source=source, catalog=catalog
    ).select(
        *facts.INDICATOR_COLUMNS,
        "realtime_start",
        "realtime_end",
        "doc_id",
        *_DAY_PARTITION_COLUMNS,
    )


def silver_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build one standardized bar per instrument and trading day, keeping the latest load."""
    source = Archive(spark, folder).source("daily_bars")
    silver = refresh_dataset(
        Lakehouse.scratch(spark), "prices", "daily_bars", source=source
    )
    return silver.select(
        "symbol",
        "date",
        *BAR_FIELDS,
        *_DAY_PARTITION_COLUMNS,
        "load_id",
        "_ingested_at",
    )


def silver_trade_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic through bronze into silver, producing one typed row per trade."""
    source = Archive(spark, folder).broker_source()
    return refresh_dataset(
        Lakehouse.scratch(spark), "live", "trades", source=source
    ).select(
        "symbol",
        "price",
        "volume",
        "trade_timestamp",
        "conditions",
        "_topic",
        "_partition",
        "_offset",
        *HOUR_PARTITION_COLUMNS,
    )


def _build_silver_cube_table(
    spark: SparkSession, folder: str, family: str
) -> DataFrame:
    source = Archive(spark, folder).document_source("cube_docs", {"family": family})
    return refresh_dataset(Lakehouse.scratch(spark), "cube", family, source=source)


def silver_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten inflation cubes into a labelled monthly table, keeping the latest document's value per cell."""
    label_columns = [f"{name}_label" for name in INFLATION_CODES]
    return _build_silver_cube_table(spark, folder, "inflation").select(
        "dataset",
        *INFLATION_CODES,
        "date",
        "value",
        "frequency",
        *label_columns,
        *PUBLICATION_COLUMNS,
        *_DAY_PARTITION_COLUMNS,
    )


def silver_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten business sentiment cubes into a labelled monthly table, keeping the latest document's value per cell."""
    label_columns = ["frequency", "geo_label", "indicator", "seasonal_adjustment"]
    return _build_silver_cube_table(spark, folder, "sentiment").select(
        "dataset",
        *SENTIMENT_CODES,
        "date",
        "value",
        *label_columns,
        *PUBLICATION_COLUMNS,
        *_DAY_PARTITION_COLUMNS,
    )


def silver_industrial_production(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten production cubes into one row per cell. Cells missing from a later document keep their previous value."""
    return _build_silver_cube_table(spark, folder, "production").select(
        "dataset",
        "frequency",
        *PRODUCTION_CODES,
        "time",
        "date",
        "value",
        *_DAY_PARTITION_COLUMNS,
    )


def silver_selective_merge(
    spark: SparkSession,
    folder: str,
    year: int = 2025,
    months: Sequence[int] = (7, 8, 9),
) -> DataFrame:
    """Build silver prices from rows landed before the given months, then upsert only rows landed in those months."""
    lake = Lakehouse.scratch(spark)
    run_bronze(
        lake, "prices", "daily_bars", source=Archive(spark, folder).source("daily_bars")
    )
    cutoff_date = dt.date(year, min(months), 1) - dt.timedelta(days=1)
    run_silver(
        lake, "prices", "daily_bars", where={"_landed_date": Between(end=cutoff_date)}
    )
    run_silver(
        lake,
        "prices",
        "daily_bars",
        where={"_landed_year": year, "_landed_month": months},
    )
    silver = lake.read(layer=SILVER, feed="prices", dataset="daily_bars")
    return silver.select(
        "symbol", "date", *BAR_FIELDS, "load_id", *MONTH_PARTITION_COLUMNS
    )


def gold_intraday_candles(
    spark: SparkSession, folder: str, watermark: str = LIVE_WATERMARK
) -> DataFrame:
    """Stream all trades and return the five-minute candles finalized by the watermark."""
    lake = Lakehouse.scratch(spark)
    trades = Archive(spark, folder).source("trades").stream(spark)
    run_gold(lake, "intraday_candles", inputs={"trades": trades}, watermark=watermark)
    candles = lake.table(GOLD, "intraday_candles").read()
    return candles.select(
        "trade_timestamp", "symbol", *CANDLE_FIELDS, *HOUR_PARTITION_COLUMNS, "minute"
    )


def gold_daily_prices(
    spark: SparkSession,
    folder: str,
    built_at: str = "2026-01-01",
    refresh_from: str = "2025-10-01",
) -> DataFrame:
    """Build the price fact table for listed instruments as of ``built_at``, then refresh from ``refresh_from`` on."""
    archive = Archive(spark, folder)
    lake = Lakehouse.scratch(spark)
    instruments = archive.read("instruments")
    as_of_bars = deduplicate_loads(
        filter_by_arrival(archive.read("daily_bars"), "ingested_at", None, built_at)
    )
    run_gold(lake, "daily_prices", inputs={"bars": as_of_bars}, instruments=instruments)
    refresh_filter = {"date": Between(as_date(refresh_from))}
    run_gold(
        lake,
        "daily_prices",
        inputs={"bars": archive.current_bars()},
        where=refresh_filter,
        instruments=instruments,
    )
    return (
        lake.table(GOLD, "daily_prices")
        .read()
        .select("symbol", "date", *BAR_FIELDS, *_DAY_PARTITION_COLUMNS)
    )


def gold_indicator_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the indicator fact table for all catalog series, with price indices as year-over-year percent change."""
    archive = Archive(spark, folder)
    lake = Lakehouse.scratch(spark)
    inputs = {"indicators": archive.current_indicators()}
    run_gold(
        lake, "indicator_series", inputs=inputs, catalog=archive.read("series_catalog")
    )
    return (
        lake.table(GOLD, "indicator_series")
        .read()
        .select(*facts.INDICATOR_COLUMNS, *_DAY_PARTITION_COLUMNS)
    )


def _panel_inputs(archive: Archive) -> dict[str, DataFrame]:
    indicators = facts.indicator_series(
        archive.current_indicators(), fixed_rules=facts.PANEL_FACT_RULES
    )
    return {"prices": archive.read("daily_bars"), "indicators": indicators}


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join each instrument's month-end price and return to seven indicators without materializing the result."""
    return facts.monthly_panel(**_panel_inputs(Archive(spark, folder)))


def gold_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly panel to a gold table and return it."""
    lake = Lakehouse.scratch(spark)
    run_gold(lake, "monthly_panel", inputs=_panel_inputs(Archive(spark, folder)))
    return move_columns_to_end(
        lake.table(GOLD, "monthly_panel").read(), MONTH_PARTITION_COLUMNS
    )


def gold_partial_rebuild(
    spark: SparkSession,
    folder: str,
    built_at: str = "2025-07-01",
    year: int = 2025,
    months: Sequence[int] = (4, 5, 6, 7, 8, 9),
) -> DataFrame:
    """Build monthly returns as of ``built_at``, then rebuild the given months. ``built_by`` identifies the run."""
    loads = Archive(spark, folder).read("daily_bars")
    lake = Lakehouse.scratch(spark)
    as_of_bars = filter_by_arrival(loads, "ingested_at", None, built_at)
    run_gold(
        lake, "monthly_returns", inputs={"bars": as_of_bars}, stamp={"built_by": 1}
    )
    partition_filter = {"year": year, "month": months}
    run_gold(
        lake,
        "monthly_returns",
        inputs={"bars": loads},
        where=partition_filter,
        stamp={"built_by": 2},
    )
    returns = lake.table(GOLD, "monthly_returns").read()
    return returns.select(
        "symbol",
        "date",
        "adj_close",
        "market_return",
        *MONTH_PARTITION_COLUMNS,
        "built_by",
    )


def custom_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build dividend-adjusted OHLC bars by running a custom transform as a gold step."""
    lake = Lakehouse.scratch(spark)
    fact = Fact("adjusted_bars", adjust_bars, {"bars": SILVER_BARS})
    run_gold(
        lake,
        fact,
        inputs={"bars": Archive(spark, folder).current_bars()},
        fields=["open", "high", "low"],
    )
    adjusted_bars = lake.table(GOLD, fact.name).read()
    return adjusted_bars.select(
        "symbol", "date", "factor", "adj_open", "adj_high", "adj_low", "adj_close"
    )


def latest_observation_snapshot(
    spark: SparkSession, folder: str, first_taken: str = "2025-07-01"
) -> DataFrame:
    """Snapshot the latest observation per instrument and indicator, overwriting an earlier snapshot."""
    archive = Archive(spark, folder)
    table = Lakehouse.scratch(spark).table(GOLD, "latest_observations")
    feeds = [
        archive.read("daily_bars").withColumnRenamed("adj_close", "value"),
        archive.read("indicator_values"),
    ]
    loads = tagged_union(
        feeds,
        ["prices", "indicators"],
        ["symbol", "date", "value", "ingested_at", "load_id"],
    )
    for as_of_loads in (
        filter_by_arrival(loads, "ingested_at", None, first_taken),
        loads,
    ):
        table.overwrite(
            latest_by_date(as_of_loads, ["source", "symbol"]).drop("load_id")
        )
    return table.read()


def messages_to_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming pipeline from broker records through bronze and silver to finalized gold candles."""
    lake = Lakehouse.scratch(spark)
    run_live_path(lake, Archive(spark, folder).broker_source())
    return (
        lake.table(GOLD, "intraday_candles")
        .read()
        .select("trade_timestamp", "symbol", *CANDLE_FIELDS)
    )


def documents_to_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch pipeline from documents and price files through every layer to the monthly panel."""
    archive = Archive(spark, folder)
    feed_inputs = {
        "list": archive.documents("observation_docs"),
        "cube": archive.documents("cube_docs"),
        "prices": archive.read("daily_bars"),
    }
    lake = Lakehouse.scratch(spark)
    catalog = archive.read("series_catalog")
    return move_columns_to_end(
        run_batch_path(lake, catalog, arrivals=feed_inputs, delivery="archive"),
        MONTH_PARTITION_COLUMNS,
    )
