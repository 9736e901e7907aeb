"""Exact return correlations within peer groups of any size.

Each group is hash-partitioned into blocks of about ``tile_symbols`` symbols, and each pair of blocks forms a
tile handled by one task. A tile's correlations take a few matrix products and are never materialised as rows.
Each tile emits only a few rows per symbol (its top peers or local cluster), which Spark merges across tiles.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketloom.models.profiles import (
    MIN_RETURNS,
    SCORE_DECIMALS,
    SYMBOLS_PER_TILE,
    top_k_in_tile,
    merge_top_k,
    build_return_profiles,
    to_matrix,
)
from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_lookup
from marketloom.session import cut_lineage

# A sum of squared deviations this small relative to the raw sum of squares is rounding error in a constant series.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def _peer_tiles(
    bars: DataFrame, instruments: DataFrame, min_days: int, tile_symbols: int
) -> GroupedData:
    groups = instruments.where(col("peer_group").isNotNull()).select(
        "symbol", "peer_group"
    )
    members = cut_lineage(build_return_profiles(bars, min_days).join(groups, "symbol"))
    block_counts = members.groupBy("peer_group").agg(
        ceil(count("*") / tile_symbols).alias("blocks")
    )
    return (
        join_lookup(members, block_counts, ["peer_group"])
        .withColumn("block", pmod(xxhash64("symbol"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("peer_group", "low", "high")
    )


def _overlap_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise-complete Pearson correlation and overlapping day count for each left and right row pair."""
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    day_counts = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / day_counts
        sq_dev_y = sum_sq_y - sum_y**2 / day_counts
        correlation = (x @ y.T - sum_x * sum_y / day_counts) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    has_variance = (sq_dev_x > _ZERO_VARIANCE_TOLERANCE * sum_sq_x) & (
        sq_dev_y > _ZERO_VARIANCE_TOLERANCE * sum_sq_y
    )
    return np.where(has_variance, correlation, np.nan), day_counts


def _tile_correlations(
    tile: pd.DataFrame, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return square correlation and day count matrices, with NaN correlations for invalid or out-of-tile pairs."""
    returns = to_matrix(tile, missing=np.nan)
    is_low, is_high = (
        (tile["block"] == tile[side]).to_numpy() for side in ("low", "high")
    )
    matrices = np.full((2, len(tile), len(tile)), np.nan)
    for matrix, submatrix in zip(
        matrices, _overlap_correlations(returns[is_low], returns[is_high])
    ):
        matrix[np.ix_(is_low, is_high)] = submatrix
        matrix[np.ix_(is_high, is_low)] = submatrix.T
    correlations, day_counts = matrices
    np.fill_diagonal(correlations, np.nan)
    return np.where(day_counts >= min_days, correlations, np.nan), day_counts


def correlated_peers(
    bars: DataFrame,
    instruments: DataFrame,
    places: int = 3,
    min_days: int = MIN_RETURNS,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Return each instrument's top peers within its peer group, ranked by correlation of daily returns.

    A pair needs at least ``min_days`` overlapping returns, and neither series may be constant over those days.
    """

    def find_top_peers(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol")
        correlations, day_counts = _tile_correlations(tile, min_days)
        top_k = top_k_in_tile(correlations, tile["symbol"], tile["symbol"], places)
        rows, columns = (
            pd.Index(tile["symbol"]).get_indexer(top_k[side])
            for side in ("symbol", "other")
        )
        return top_k.assign(day_count=day_counts[rows, columns].astype(np.int64))

    tiles = _peer_tiles(bars, instruments, min_days, tile_symbols)
    candidates = tiles.applyInPandas(
        find_top_peers, "symbol string, other string, score double, day_count bigint"
    )
    return merge_top_k(candidates, places).select(
        "symbol",
        "place",
        col("other").alias("peer"),
        col("score").alias("correlation"),
        "day_count",
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = new_labels[new_labels]
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def comovement_clusters(
    bars: DataFrame,
    instruments: DataFrame,
    min_correlation: float = 0.5,
    min_days: int = MIN_RETURNS,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Cluster instruments into the connected components of the graph of strongly correlated peers.

    Return each symbol's ``cluster`` (identified by its smallest symbol), the cluster size and the symbol's
    number of direct links. A symbol without links forms a singleton cluster.
    """

    def find_local_clusters(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol")
        symbols = tile["symbol"].to_numpy()
        adjacency = (
            np.round(_tile_correlations(tile, min_days)[0], SCORE_DECIMALS)
            >= min_correlation
        )
        columns = {
            "symbol": symbols,
            "reaches": symbols[_label_components(adjacency)],
            "link_count": adjacency.sum(axis=1),
        }
        return pd.DataFrame(columns)[adjacency.any(axis=1)]

    tiles = _peer_tiles(bars, instruments, min_days, tile_symbols)
    local_clusters = cut_lineage(
        tiles.applyInPandas(
            find_local_clusters, "symbol string, reaches string, link_count bigint"
        )
    )
    components = connected_components(local_clusters.select("symbol", "reaches")).toDF(
        "symbol", "cluster"
    )
    cluster_sizes = components.groupBy("cluster").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        bars.select("symbol", lit(0).alias("link_count"))
        .unionByName(local_clusters.drop("reaches"))
        .groupBy("symbol")
        .agg(F.sum("link_count").alias("link_count"))
        .join(components, "symbol", "left")
        .withColumn("cluster", coalesce("cluster", "symbol"))
    )
    return join_lookup(members, cluster_sizes, ["cluster"], "left").select(
        "symbol",
        "cluster",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        "link_count",
    )
