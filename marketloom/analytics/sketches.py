"""Approximate aggregations using bounded-size sketches that can be stored and merged later."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    xxhash64,
)

from marketloom.functions.dates import DAY, HOUR, MINUTE, floor_time, utc_date
from marketloom.operators.trades import clean_trades

# Accuracy of delay quantiles; the relative rank error is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 4000
# Size of a KLL quantile sketch; its rank error is under 0.7 percent at 99 percent confidence.
SIZE_SKETCH_K = 400
# Log2 of the HyperLogLog bucket count; the standard error is 0.8 percent.
SYMBOL_SKETCH_BITS = 14


def _quantile_columns(estimates_col: str, quantiles: Sequence[float]) -> list[Column]:
    return [
        col(estimates_col)[index].alias(f"p{quantile * 100:g}")
        for index, quantile in enumerate(quantiles)
    ]


def arrival_delays(
    trades: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99)
) -> DataFrame:
    """Estimate quantiles of trade arrival delay in seconds, per arrival hour and overall (null ``arrival_hour``).

    ``over_two_minutes`` is the exact count of trades that a two-minute watermark could drop.
    """
    delays = trades.where(col("trade_timestamp").isNotNull()).select(
        floor_time("received_at", HOUR).alias("arrival_hour"),
        ((unix_micros("received_at") - unix_micros("trade_timestamp")) / 1e6).alias(
            "delay"
        ),
    )
    aggs = [
        count("*").alias("trade_count"),
        count_if(col("delay") > 2 * MINUTE).alias("over_two_minutes"),
        percentile_approx("delay", list(quantiles), DELAY_ACCURACY).alias("estimates"),
    ]
    hourly = delays.groupBy("arrival_hour").agg(*aggs)
    overall = delays.agg(*aggs)
    return hourly.unionByName(overall, allowMissingColumns=True).select(
        "arrival_hour",
        "trade_count",
        "over_two_minutes",
        *_quantile_columns("estimates", quantiles),
    )


def daily_size_sketches(trades: DataFrame) -> DataFrame:
    """Build a KLL sketch of volumes per symbol and UTC ``date`` from valid, deduplicated trades."""
    return (
        clean_trades(trades)
        .groupBy("symbol", utc_date("trade_timestamp").alias("date"))
        .agg(
            count("*").alias("trade_count"),
            F.max("volume").alias("max_volume"),
            kll_sketch_agg_double("volume", SIZE_SKETCH_K).alias("sketch"),
        )
    )


def size_quantiles(
    sketches: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Merge the given daily sketches to estimate trade size quantiles per symbol."""
    merged_sketch = kll_merge_agg_double("sketch", SIZE_SKETCH_K)
    return (
        sketches.groupBy("symbol")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.max("max_volume").alias("max_volume"),
            kll_sketch_get_quantile_double(merged_sketch, lit(list(quantiles))).alias(
                "estimates"
            ),
        )
        .select(
            "symbol",
            "trade_count",
            "max_volume",
            *_quantile_columns("estimates", quantiles),
        )
    )


def hourly_symbol_sketches(trades: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the symbols traded in each UTC ``hour``."""
    # Hash the symbols first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), SYMBOL_SKETCH_BITS)
    return (
        trades.dropna(subset=["symbol", "trade_timestamp"])
        .groupBy(floor_time("trade_timestamp", HOUR).alias("hour"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour, per day and overall from the hourly sketches."""
    starts = {
        "hour": col("hour"),
        "day": floor_time("hour", DAY),
        "all": lit(None).cast("timestamp"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "row_count", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("symbol_count"),
        )
    )
