"""Data quality checks on the archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics import quality
from marketloom.analytics.intraday import detect_price_spikes
from marketloom.operators.series import monthly_series
from marketloom.plans.quarantine import quarantine_bars, quarantine_documents
from marketloom.sources.archive import Archive
from marketloom.sources.lakehouse import Lakehouse


def validate_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine current bars that fail validation and return them with their failure reasons."""
    _, quarantined_df = quarantine_bars(
        Lakehouse.scratch(spark), Archive(spark, folder).current_bars()
    )
    return quarantined_df.select("symbol", "date", "load_id", "reasons")


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed documents and return the status and usable entry count of every document."""
    archive = Archive(spark, folder)
    observation_docs_df = archive.documents("observation_docs")
    cube_docs_df = archive.documents("cube_docs")
    audit_df, _ = quarantine_documents(
        Lakehouse.scratch(spark), observation_docs_df, cube_docs_df
    )
    return audit_df


def audit_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, duplicate and malformed messages in each partition of the trade topic."""
    return quality.audit_log(Archive(spark, folder).read("trade_messages"))


def distinct_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List the hourly partitions affected per arrival date, showing which must be rebuilt for late trades."""
    return quality.find_affected_partitions(Archive(spark, folder).read("trades"))


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps in monthly indicators as month ranges to backfill."""
    archive = Archive(spark, folder)
    return quality.find_missing_months(
        monthly_series(archive.current_indicators(), archive.read("series_catalog"))
    )


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return date ranges in which an instrument has no price although its venue was open."""
    archive = Archive(spark, folder)
    return quality.find_missing_trading_days(
        archive.current_bars(), archive.read("instruments")
    )


def reconcile_trades_with_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the live feed's daily close and volume with the bars, keeping unmatched rows from both sides."""
    archive = Archive(spark, folder)
    return quality.reconcile(archive.read("trades"), archive.current_bars())


def flag_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades with outlier prices (likely entry errors) that would distort candle highs and lows."""
    return detect_price_spikes(Archive(spark, folder).read("trades"))
