"""Tests that skew handling for groups too large for one task matches the naive implementations."""

import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from marketloom.analytics.intraday import running_vwap
from marketloom.analytics.quality import audit_log
from marketloom.analytics.revisions import restatements, revision_history
from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_lookup
from marketloom.queries import (
    intraday_sql,
    models,
    prices_sql,
    quality,
    quality_sql,
    series_sql,
)
from marketloom.session import session_settings
from tests.builders import TRADES_SCHEMA, trading_day_at
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Prevent AQE from coalescing the small test partitions into one."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(rows):
    """Build skewed rows with ties and null values: two thirds share a hot key and a fifth have a null key."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 200 + [None] * 61 + [f"thin{n // 4}" for n in range(39)]
    values = [
        None if n % 7 == 0 or 40 < n < 120 else float(rng.integers(30))
        for n in range(len(keys))
    ]
    return rows("key string, n int, value double", *zip(keys, range(len(keys)), values))


def test_trades_with_same_timestamp_are_split_without_checkpointing(rows):
    times = ["10:00:01"] + ["10:00:00.5"] * 60 + ["10:00:00"]
    trades = rows(
        TRADES_SCHEMA,
        *((n, "A", trading_day_at(time), 1, 1) for n, time in enumerate(times)),
    )
    report = running_vwap(trades, block_rows=10)
    assert "ExistingRDD" not in get_physical_plan(report)
    assert_rows(
        report.select("trade_id", "day_volume"),
        [(0, 62), *((n, n + 1) for n in range(1, 61)), (61, 1)],
    )
    assert (
        len({row[0] for row in report.select(spark_partition_id(), "vwap").collect()})
        > 3
    )


@pytest.mark.parametrize(
    "report, table, statement, blocks",
    [
        pytest.param(
            running_vwap,
            "trades",
            intraday_sql.RUNNING_VWAP,
            "block_rows",
            id="running_vwap",
        ),
        pytest.param(
            audit_log,
            "trade_messages",
            quality_sql.LOG_AUDIT,
            "block_rows",
            id="audit_log",
        ),
        pytest.param(
            restatements,
            "daily_bars",
            prices_sql.RESTATEMENTS,
            "block_rows",
            id="restatements",
        ),
        pytest.param(
            revision_history,
            "indicator_values",
            series_sql.REVISION_HISTORY,
            "block_seconds",
            id="history",
        ),
    ],
)
def test_reports_match_sql_at_minimum_block_size(
    archive, report, table, statement, blocks
):
    assert_matches_sql(
        report(archive.read(table), **{blocks: 1}), archive.folder, statement
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, conf_overrides):
        yield


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, no_broadcasts
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(0, 6000, numPartitions=8).select("id", key.alias("key"))
    joined = join_lookup(facts, facts.groupBy("key").count(), ["key"])
    aggregated = joined.groupBy("key").agg(F.sum(col("id") / col("count")))
    assert len(aggregated.collect()) == 4001
    assert "skew=true" in get_physical_plan(aggregated)


@pytest.mark.parametrize(
    "query, spread_by",
    [
        (models.correlated_peers, r"peer_group#\w+, low#\w+, high#"),
        (models.approx_similar_instruments, r"symbol#\w+, other#"),
        (quality.missing_months, r"symbol#\w+, date#"),
    ],
)
def test_rows_are_repartitioned_by_finer_key_after_lookup_join(
    archive, no_broadcasts, query, spread_by
):
    assert re.search(
        rf"hashpartitioning\({spread_by}",
        get_physical_plan(query(archive.spark, archive.folder)),
    )


def test_connected_components_handles_long_chain_star_and_self_loops(rows):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (500, 500),
        (7, 7),
        (199, 100),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 199)
    ]
    assert_rows(connected_components(rows("one int, other int", *edges)), expected)
