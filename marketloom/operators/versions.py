"""Deduplicate overlapping loads by keeping the latest version of each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

SERIES_KEY = ("symbol", "date")
LOAD_ORDER = ("ingested_at", "load_id")
DOCUMENT_ORDER = ("landed_at", "doc_id", "position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, ordering by ``order_cols`` descending with nulls last.

    Spark plans the rank filter as a window group limit on both sides of the shuffle, so each task
    shuffles at most one row per key regardless of the number of duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_cols))
    ranked = df.withColumn("_age", row_number().over(window))
    return ranked.where(col("_age") == 1).drop("_age")


def deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Deduplicate price or indicator loads, keeping the latest load's row for each symbol and date.

    The result has at most one row per symbol and calendar day, regardless of the number of loads.
    Downstream steps rely on this bound to hold a symbol's full history in a window or an array.
    """
    return latest_per_key(loads, SERIES_KEY, LOAD_ORDER)


def latest_by_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the latest date for each key.

    Overlapping loads need no prior deduplication: the load columns, if present, break ties within
    a date, and a late-arriving load for an older date never takes precedence.
    """
    return latest_per_key(
        df, keys, ["date", *(name for name in LOAD_ORDER if name in df.columns)]
    )
