"""K-means clustering of instruments by return and risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from marketloom.functions.numbers import value_range
from marketloom.models.profiles import MIN_RETURNS
from marketloom.operators.ordered import running_sum, value_blocks, with_running
from marketloom.operators.returns import daily_returns
from marketloom.session import cut_lineage

_MEASURES = ("mean_return", "volatility")
_CONVERGENCE_FRACTION = 0.002
_MAX_ITERATIONS = 200


def _standardize_measures(measures: DataFrame) -> DataFrame:
    """Add ``point``, an array of the measures' z-scores across all instruments."""
    stats = (
        struct(avg(name), when(value_range(name) > 0, stddev_pop(name)))
        for name in _MEASURES
    )
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_MEASURES, measures.agg(*stats).first())
    ]
    return measures.withColumn("point", array(*z_scores))


def _nearest_cluster(centroids: Sequence[Row]) -> Column:
    """Return the cluster whose centroid is nearest to ``point``."""

    def build_candidate(centroid: Row) -> Column:
        squared_distance = sum(
            (col("point")[axis] - mean) ** 2 for axis, mean in enumerate(centroid.mean)
        )
        return struct(
            squared_distance.alias("distance"), lit(centroid.cluster).alias("cluster")
        )

    return array_min(array(*map(build_candidate, centroids)))["cluster"]


def risk_clusters(
    bars: DataFrame, clusters: int = 4, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each instrument's mean daily return and volatility, and a k-means ``cluster`` from their z-scores.

    Lloyd's algorithm is initialised from equal-sized volatility buckets rather than random centroids, so the
    result is deterministic and never worse than those buckets. It stops when the fraction of instruments
    that would be reassigned is at most ``_CONVERGENCE_FRACTION``.
    """
    measures = cut_lineage(
        daily_returns(bars)
        .groupBy("symbol")
        .agg(
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            count("*").alias("returns"),
        )
        .where(col("returns") >= min_returns)
    )
    symbol_count = measures.count()
    if not symbol_count:
        return measures.select("symbol", *_MEASURES, lit(0).alias("cluster"))
    standardized = _standardize_measures(measures).withColumn("market", lit(0))
    block = value_blocks("volatility")
    rank = {"rank": running_sum(lit(1))}
    points = cut_lineage(
        with_running(standardized, ["market"], ["volatility", "symbol"], block, rank)
    )

    mean_point = array(
        *(avg(col("point")[axis]) for axis in range(len(_MEASURES)))
    ).alias("mean")
    assignment = floor(clusters * (col("rank") - 1) / symbol_count).cast("int")
    centroids = points.groupBy(assignment.alias("cluster")).agg(mean_point).collect()
    for _ in range(_MAX_ITERATIONS):
        next_assignment = _nearest_cluster(centroids)
        reassigned_count = count_if(next_assignment != assignment).alias("moved")
        centroids = (
            points.groupBy(next_assignment.alias("cluster"))
            .agg(mean_point, reassigned_count)
            .collect()
        )
        if (
            sum(centroid.moved for centroid in centroids)
            <= _CONVERGENCE_FRACTION * symbol_count
        ):
            return points.select("symbol", *_MEASURES, assignment.alias("cluster"))
        assignment = next_assignment
    raise RuntimeError(f"the clusters have not settled after {_MAX_ITERATIONS} passes")
