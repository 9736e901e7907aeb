"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct


def join_by_month(df: DataFrame, monthly_df: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``date`` to a table that has a fixed number of rows per month.

    The monthly table has only twelve dates a year regardless of data volume, so it is broadcast
    to avoid shuffling ``df`` on a low-cardinality key.
    """
    return df.join(broadcast(monthly_df), "date", how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table or aggregate that has one row per key and grows with the data.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions across
    tasks. However, it skips that split when an adjacent step shares the join's partitioning, and that
    step would inherit the skew too. Joining on a struct of the keys gives the join a distinct
    partitioning. It also makes the join null-safe.
    """
    keyed_lookup = lookup_df.withColumn("_lookup_key", struct(*join_keys)).drop(
        *join_keys
    )
    return df.join(keyed_lookup, struct(*join_keys) == col("_lookup_key"), how).drop(
        "_lookup_key"
    )
